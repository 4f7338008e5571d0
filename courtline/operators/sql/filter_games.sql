-- With no filters set, every game with its month and swing.
SELECT s.game_id, s.game_date, s.short_name, s.home_team_abbrev, s.away_team_abbrev, c.month,
       s.win_probability_swing
FROM @games_with_stats@ s LEFT JOIN @game_calendar@ c ON c.game_id = s.game_id
WHERE coalesce(s.win_probability_swing, 0) >= 0
