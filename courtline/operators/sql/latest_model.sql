-- Per game, the model whose newest prediction is the most recent (ties: greater path).
SELECT game_id, model_path, last_scored_at
FROM (
  SELECT game_id, model_path, last_scored_at,
         row_number() OVER (PARTITION BY game_id ORDER BY last_scored_at DESC, model_path DESC) AS rn
  FROM (SELECT game_id, model_path, max(scored_at) AS last_scored_at
        FROM predictions GROUP BY game_id, model_path))
WHERE rn = 1
