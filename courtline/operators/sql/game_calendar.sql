-- Calendar day and month label of each game, in UTC.
SELECT game_id, game_date, CAST(game_date AT TIME ZONE 'UTC' AS DATE) AS game_day,
       strftime(game_date AT TIME ZONE 'UTC', '%B %Y') AS month
FROM games
