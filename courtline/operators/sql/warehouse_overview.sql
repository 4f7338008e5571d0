-- Status-page counts: a play counts once per model that scored it, at least once.
WITH store AS (SELECT game_id, play_id, count(*) AS n FROM @current_predictions@ GROUP BY game_id, play_id),
stored AS (SELECT p.game_id, p.play_id, p.updated_at FROM plays p
           WHERE p.game_id IN (SELECT game_id FROM games))
SELECT (SELECT count(DISTINCT game_id) FROM games) AS games,
       CAST(coalesce(sum(greatest(coalesce(s.n, 0), 1)), 0) AS BIGINT) AS plays,
       CAST(coalesce(sum(coalesce(s.n, 0)), 0) AS BIGINT) AS predictions,
       max(p.updated_at) AS latest_play_update
FROM stored p LEFT JOIN store s ON s.game_id = p.game_id AND s.play_id = p.play_id
