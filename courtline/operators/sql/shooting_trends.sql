-- Shots of each player by season and kind, with the share made now and the time before.
WITH found AS (
  SELECT p.text, year(g.game_date) + (month(g.game_date) >= 8)::INT AS season,
    nullif(strpos(p.text, ' makes '), 0) AS made_at, nullif(strpos(p.text, ' misses '), 0) AS missed_at
  FROM plays p JOIN games g ON g.game_id = p.game_id WHERE g.game_date IS NOT NULL),
shots AS (
  SELECT season::INT AS season, trim(left(text, least(made_at, missed_at) - 1)) AS player,
    coalesce(made_at < coalesce(missed_at, made_at + 1), false) AS made,
    substr(text, CASE WHEN made_at < coalesce(missed_at, made_at + 1) THEN made_at + 7
                      ELSE missed_at + 8 END) AS rest
  FROM found WHERE made_at IS NOT NULL OR missed_at IS NOT NULL),
shares AS (
  SELECT player, season, CASE WHEN contains(rest, 'free throw') THEN 'free throw'
    WHEN contains(rest, 'three point') THEN 'three' ELSE 'two' END AS shot_kind,
    count(*) AS attempts, count(*) FILTER (made) AS made, count(*) FILTER (made) / count(*) AS made_share
  FROM shots WHERE player <> '' GROUP BY ALL)
SELECT *, lag(made_share) OVER (PARTITION BY player, shot_kind ORDER BY season) AS previous_share
FROM shares
