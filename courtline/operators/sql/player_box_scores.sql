-- Points, made shots and assists of each player in each game, from the texts of plays.
WITH made AS (
  SELECT game_id, team_id, text, trim(split_part(text, ' makes ', 1)) AS scorer,
    coalesce(TRY_CAST(CASE WHEN regexp_full_match(raw_json ->> '$.scoreValue', '[+-]?[0-9]+')
      THEN raw_json ->> '$.scoreValue' END AS BIGINT), 0) AS points
  FROM plays WHERE contains(text, ' makes ')),
parts AS (
  SELECT game_id, team_id, scorer AS player, points, 1 AS made_shots, 0 AS assists FROM made
  UNION ALL
  SELECT game_id, team_id, trim(regexp_extract(text, '\(([^(]*) assists\)$', 1)), 0, 0, 1
  FROM made WHERE regexp_matches(text, '\([^(]* assists\)$'))
SELECT game_id, team_id, player, sum(points)::BIGINT AS points, sum(made_shots)::BIGINT AS made_shots,
  sum(assists)::BIGINT AS assists
FROM parts WHERE player <> '' GROUP BY ALL
