-- Rows removed with the unfinished games (status not final, or unknown) from each table.
WITH ids AS (SELECT DISTINCT game_id FROM games WHERE status IS DISTINCT FROM 'STATUS_FINAL')
SELECT 'games' AS table_name, count(*) AS rows_before,
       count(*) FILTER (WHERE game_id IN (SELECT game_id FROM ids)) AS rows_deleted,
       count(*) - count(*) FILTER (WHERE game_id IN (SELECT game_id FROM ids)) AS rows_after FROM games
UNION ALL
SELECT 'plays', count(*), count(*) FILTER (WHERE game_id IN (SELECT game_id FROM ids)),
       count(*) - count(*) FILTER (WHERE game_id IN (SELECT game_id FROM ids)) FROM plays
UNION ALL
SELECT 'predictions', count(*), count(*) FILTER (WHERE game_id IN (SELECT game_id FROM ids)),
       count(*) - count(*) FILTER (WHERE game_id IN (SELECT game_id FROM ids)) FROM predictions
