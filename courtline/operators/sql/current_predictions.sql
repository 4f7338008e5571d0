-- Newest probability per (game, play, model); equal times keep the greater probability.
SELECT game_id, play_id, model_path, home_win_probability, scored_at
FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id, play_id, model_path
                               ORDER BY scored_at DESC, home_win_probability DESC) AS rn
  FROM predictions)
WHERE rn = 1
