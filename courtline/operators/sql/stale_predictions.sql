-- Current predictions older than the stored play they score.
SELECT c.game_id, c.play_id, c.model_path, c.scored_at, p.updated_at
FROM @current_predictions@ c JOIN plays p ON p.game_id = c.game_id AND p.play_id = c.play_id
WHERE p.updated_at > c.scored_at
