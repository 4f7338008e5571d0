-- Per team: games, wins, losses, win share, averages and close games.
SELECT team, count(*) AS games,
       count(*) FILTER (WHERE points_for > points_allowed) AS wins,
       count(*) - count(*) FILTER (WHERE points_for > points_allowed) AS losses,
       (count(*) FILTER (WHERE points_for > points_allowed)) / count(*) AS win_pct,
       avg(points_for) AS avg_points_for, avg(points_allowed) AS avg_points_allowed,
       avg(points_for - points_allowed) AS avg_margin,
       count(*) FILTER (WHERE abs_final_margin <= 5) AS close_games
FROM @team_games@ GROUP BY team
