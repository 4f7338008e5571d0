-- Months with games, in order of their first game.
SELECT month, first_game_date,
       CAST(row_number() OVER (ORDER BY first_game_date, month) AS INTEGER) AS position
FROM (SELECT month, min(game_date) AS first_game_date FROM @game_calendar@
      WHERE month IS NOT NULL GROUP BY month)
