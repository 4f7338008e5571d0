-- The newest game's stored row and measures.
SELECT game_id, game_date, short_name, status, home_team_abbrev, away_team_abbrev,
       home_score_final, away_score_final, final_home_win_probability, win_probability_swing,
       lead_changes, total_plays
FROM @games_with_stats@
WHERE game_id = (SELECT game_id FROM games ORDER BY game_date DESC NULLS LAST, game_id LIMIT 1)
