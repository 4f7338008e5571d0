-- The five games whose score margin, minute by minute, was nearest to each game's.
WITH eligible AS (SELECT * FROM @eligible_plays@ WHERE period BETWEEN 1 AND 4),
course AS (
  SELECT game_id, m, coalesce(last(score_margin ORDER BY sequence_number, play_id)
                              FILTER (WHERE seconds_remaining >= 2880 - 60 * m), 0) AS margin
  FROM eligible, range(1, 49) minutes(m)
  WHERE game_id IN (SELECT game_id FROM eligible WHERE period = 4) GROUP BY game_id, m),
pairs AS (
  SELECT a.game_id, b.game_id AS similar_game_id, avg(abs(a.margin - b.margin)) AS distance
  FROM course a JOIN course b ON a.m = b.m AND a.game_id <> b.game_id GROUP BY ALL)
SELECT game_id, row_number() OVER (PARTITION BY game_id ORDER BY distance, similar_game_id)::INT AS position,
  similar_game_id, distance
FROM pairs QUALIFY position <= 5
