-- First, last, lowest and highest latest-model probability per game.
WITH p AS (
  SELECT game_id, home_win_probability AS prob,
         row_number() OVER (PARTITION BY game_id ORDER BY sequence_number, play_id) AS first_rn,
         row_number() OVER (PARTITION BY game_id ORDER BY sequence_number DESC, play_id DESC) AS last_rn
  FROM @play_log@ WHERE home_win_probability IS NOT NULL)
SELECT game_id,
       max(CASE WHEN first_rn = 1 THEN prob END) AS opening_probability,
       max(CASE WHEN last_rn = 1 THEN prob END) AS final_probability,
       min(prob) AS min_probability, max(prob) AS max_probability,
       max(prob) - min(prob) AS swing, count(*) AS predicted_plays
FROM p GROUP BY game_id
