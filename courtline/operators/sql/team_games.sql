-- Each game from the home and from the away side.
WITH gws AS (SELECT * FROM @games_with_stats@)
SELECT game_id, true AS is_home, home_team_abbrev AS team, away_team_abbrev AS opponent,
       home_score_final AS points_for, away_score_final AS points_allowed, abs_final_margin
FROM gws WHERE home_team_abbrev IS NOT NULL
UNION ALL
SELECT game_id, false, away_team_abbrev, home_team_abbrev, away_score_final, home_score_final,
       abs_final_margin
FROM gws WHERE away_team_abbrev IS NOT NULL
