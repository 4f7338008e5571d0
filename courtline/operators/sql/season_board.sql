-- Every game's board line, newest first.
SELECT CAST(row_number() OVER (ORDER BY game_date DESC NULLS LAST, game_id) AS INTEGER) AS position,
       game_id, game_date, short_name, away_team_abbrev, away_score_final, home_team_abbrev,
       home_score_final, abs_final_margin, total_score, win_probability_swing, lead_changes,
       final_home_win_probability
FROM @games_with_stats@
