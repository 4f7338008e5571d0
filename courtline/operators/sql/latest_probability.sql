-- The last play with a probability, per game.
SELECT game_id, play_id, sequence_number, home_win_probability FROM (
  SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY sequence_number DESC, play_id DESC) AS rn
  FROM @play_log@ WHERE home_win_probability IS NOT NULL)
WHERE rn = 1
