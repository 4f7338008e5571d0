-- Distinct event ids listed on each parseable scoreboard.
WITH b AS (SELECT fetch_id, game_day, payload::JSON AS j FROM scoreboards
           WHERE coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)),
e AS (SELECT fetch_id, game_day, unnest(CAST(json_extract(j, '$.events') AS JSON[])) AS ev
      FROM b WHERE json_type(j, '$.events') = 'ARRAY')
SELECT DISTINCT fetch_id, game_day, ev->>'$.id' AS event_id FROM e WHERE ev->>'$.id' IS NOT NULL
