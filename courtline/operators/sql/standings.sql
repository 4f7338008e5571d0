-- Team stats ranked by win share, then average margin (NULL last), then team.
SELECT CAST(row_number() OVER (ORDER BY win_pct DESC, avg_margin DESC NULLS LAST, team) AS INTEGER) AS rank,
       team, games, wins, losses, win_pct, avg_points_for, avg_points_allowed, avg_margin, close_games
FROM @team_stats@
