-- Games per UTC calendar day; undated games as one group.
SELECT CAST(game_date AT TIME ZONE 'UTC' AS DATE) AS game_day, count(*) AS games
FROM games GROUP BY 1
