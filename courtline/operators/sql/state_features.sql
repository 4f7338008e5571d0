-- Model features of every valid requested state.
SELECT s.request_id, s.period, s.seconds_remaining, s.home_score, s.away_score,
       s.home_score - s.away_score AS score_margin,
       abs(s.home_score - s.away_score) AS abs_score_margin,
       s.home_score + s.away_score AS total_score,
       (s.home_score - s.away_score)::DOUBLE / (greatest(s.seconds_remaining, 1)::DOUBLE / 60.0)
         AS score_margin_per_minute,
       CASE WHEN s.home_score > s.away_score THEN 1 ELSE 0 END AS is_home_leading,
       CASE WHEN s.home_score = s.away_score THEN 1 ELSE 0 END AS is_tied,
       CASE WHEN s.seconds_remaining <= 300 THEN 1 ELSE 0 END AS is_late_game,
       CASE WHEN s.scoring_play THEN 1 ELSE 0 END AS is_scoring_play
FROM game_states s JOIN @validate_states@ v ON v.request_id = s.request_id
WHERE v.valid
