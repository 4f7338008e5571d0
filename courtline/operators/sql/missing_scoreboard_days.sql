-- Days between the first and last landed scoreboard day without a usable board.
WITH b AS (SELECT game_day,
                  coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false) AS ok
           FROM scoreboards),
span AS (SELECT min(try_strptime(game_day, '%Y%m%d'))::DATE AS s,
                max(try_strptime(game_day, '%Y%m%d'))::DATE AS e FROM scoreboards),
days AS (SELECT CAST(unnest(generate_series(s, e, INTERVAL 1 DAY)) AS DATE) AS game_day FROM span)
SELECT d.game_day, CAST(coalesce(sum(CASE WHEN NOT b.ok THEN 1 ELSE 0 END), 0) AS BIGINT) AS bad_fetches
FROM days d LEFT JOIN b ON b.game_day = strftime(d.game_day, '%Y%m%d')
GROUP BY d.game_day
HAVING coalesce(sum(CASE WHEN b.ok THEN 1 ELSE 0 END), 0) = 0
