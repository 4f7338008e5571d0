-- Every stored play, its missing scores filled between equal neighbours and its clock read to whole seconds.
WITH nearest AS (
  SELECT *, regexp_extract(clock_display, '^\s*(?:([0-9]+):)?([0-9]+)(?:\.[0-9]+)?\s*$', ['m', 's']) AS c,
    last_value(home_score IGNORE NULLS) OVER up AS hb, first_value(home_score IGNORE NULLS) OVER down AS ha,
    last_value(away_score IGNORE NULLS) OVER up AS ab, first_value(away_score IGNORE NULLS) OVER down AS aa
  FROM plays
  WINDOW up AS (PARTITION BY game_id ORDER BY sequence_number, play_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
    down AS (PARTITION BY game_id ORDER BY sequence_number, play_id ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)),
filled AS (
  SELECT game_id, play_id,
    coalesce(seconds_remaining, CASE WHEN period > 4 THEN 0 ELSE 4 - period END * 720 + coalesce(TRY_CAST(c.m AS INT), 0) * 60
      + TRY_CAST(c.s AS INT)) AS seconds_remaining,
    coalesce(home_score, CASE WHEN hb = ha THEN hb END) AS home_score,
    coalesce(away_score, CASE WHEN ab = aa THEN ab END) AS away_score, score_margin AS margin,
    (seconds_remaining IS NULL)::INT + (home_score IS NULL)::INT + (away_score IS NULL)::INT
      + (score_margin IS NULL)::INT AS missing
  FROM nearest)
SELECT game_id, play_id, seconds_remaining, home_score, away_score,
  coalesce(margin, home_score - away_score) AS score_margin,
  missing > (seconds_remaining IS NULL)::INT + (home_score IS NULL)::INT + (away_score IS NULL)::INT
    + (coalesce(margin, home_score - away_score) IS NULL)::INT AS repaired,
  seconds_remaining + home_score + away_score + coalesce(margin, home_score - away_score) IS NOT NULL AS usable
FROM filled
