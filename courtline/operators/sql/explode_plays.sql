-- One row per element of each current document's plays array, numbered from 1.
WITH w AS (
  SELECT g.game_id, d.j FROM (
    SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY fetched_at DESC, fetch_id DESC) AS rn
    FROM @document_games@) g
  JOIN @current_documents@ d ON d.fetch_id = g.fetch_id
  WHERE g.rn = 1 AND json_type(d.j, '$.plays') = 'ARRAY'),
e AS (SELECT game_id, CAST(json_extract(j, '$.plays') AS JSON[]) AS l FROM w)
SELECT game_id, CAST(generate_subscripts(l, 1) AS INTEGER) AS sequence_number,
       CAST(unnest(l) AS VARCHAR) AS play_json
FROM e
