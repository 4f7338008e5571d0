-- Every day from the first to the last landed scoreboard day.
WITH days AS (
  SELECT try_strptime(game_day, '%Y%m%d')::DATE AS d FROM scoreboards
  WHERE regexp_full_match(game_day, '[0-9]{8}'))
SELECT unnest(generate_series(min(d)::TIMESTAMP, max(d)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS game_day
FROM days
