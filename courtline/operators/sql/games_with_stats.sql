-- Every stored game with its measures, NULL where it has none.
SELECT g.game_id, g.game_date, g.short_name, g.status, g.home_team_abbrev, g.away_team_abbrev,
       s.home_score_final, s.away_score_final, s.winner, s.total_score, s.final_margin,
       s.abs_final_margin, s.opening_home_win_probability, s.final_home_win_probability,
       s.win_probability_swing, s.lead_changes, s.largest_home_lead, s.largest_away_lead,
       s.scored_plays, s.total_plays
FROM games g LEFT JOIN @game_stats@ s ON s.game_id = g.game_id
