-- Stored current probabilities of labelled plays.
SELECT c.model_path, c.game_id, c.play_id, c.home_win_probability AS p, f.home_win AS y
FROM @current_predictions@ c JOIN @training_frame@ f ON f.game_id = c.game_id AND f.play_id = c.play_id
