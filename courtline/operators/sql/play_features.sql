-- The 12 model features of every eligible play.
SELECT game_id, play_id, period, seconds_remaining, home_score, away_score, score_margin,
       abs(score_margin) AS abs_score_margin, home_score + away_score AS total_score,
       score_margin::DOUBLE / (greatest(seconds_remaining, 1)::DOUBLE / 60.0) AS score_margin_per_minute,
       CASE WHEN score_margin > 0 THEN 1 ELSE 0 END AS is_home_leading,
       CASE WHEN score_margin = 0 THEN 1 ELSE 0 END AS is_tied,
       CASE WHEN seconds_remaining <= 300 THEN 1 ELSE 0 END AS is_late_game,
       CASE WHEN scoring_play THEN 1 ELSE 0 END AS is_scoring_play
FROM @eligible_plays@
