-- Scorable plays the newest training run's model has not scored.
SELECT e.game_id, e.play_id, e.sequence_number FROM @eligible_plays@ e
WHERE e.period IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM predictions p WHERE p.game_id = e.game_id AND p.play_id = e.play_id
    AND p.model_path = (SELECT model_path FROM training_runs ORDER BY created_at DESC, run_id DESC LIMIT 1))
