-- Keys breaking the declared constraints, one row per check, table and key.
SELECT 'duplicate_key' AS check_name, 'games' AS table_name, coalesce(game_id, '') AS key_value, count(*) AS rows
FROM games GROUP BY game_id HAVING count(*) > 1
UNION ALL
SELECT 'duplicate_key', 'plays', coalesce(game_id, '') || '|' || coalesce(play_id, ''), count(*)
FROM plays GROUP BY game_id, play_id HAVING count(*) > 1
UNION ALL
SELECT 'null_required', 'games', '', count(*) FROM games WHERE game_id IS NULL HAVING count(*) > 0
UNION ALL
SELECT 'null_required', 'plays', coalesce(game_id, '') || '|' || coalesce(play_id, ''), count(*)
FROM plays WHERE game_id IS NULL OR play_id IS NULL OR sequence_number IS NULL OR raw_json IS NULL
GROUP BY 3
UNION ALL
SELECT 'orphan_play', 'plays', coalesce(game_id, ''), count(*) FROM plays
WHERE game_id IS NULL OR game_id NOT IN (SELECT game_id FROM games WHERE game_id IS NOT NULL) GROUP BY 3
UNION ALL
SELECT 'orphan_prediction', 'predictions', coalesce(p.game_id, '') || '|' || coalesce(p.play_id, ''), count(*)
FROM predictions p WHERE NOT EXISTS (SELECT 1 FROM plays x WHERE x.game_id = p.game_id AND x.play_id = p.play_id)
GROUP BY 3
UNION ALL
SELECT 'sequence_collision', 'plays', coalesce(game_id, '') || '|' || CAST(sequence_number AS VARCHAR), count(*)
FROM plays WHERE sequence_number IS NOT NULL GROUP BY game_id, sequence_number HAVING count(*) > 1
