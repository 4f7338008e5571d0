-- Features of eligible plays with every feature known, labelled by the last eligible play.
WITH f AS (SELECT f.*, e.sequence_number FROM @play_features@ f
           JOIN @eligible_plays@ e ON e.game_id = f.game_id AND e.play_id = f.play_id),
lab AS (SELECT game_id, CASE WHEN home_score > away_score THEN 1 ELSE 0 END AS home_win FROM (
          SELECT *, row_number() OVER (PARTITION BY game_id ORDER BY sequence_number DESC, play_id DESC) AS rn
          FROM @eligible_plays@) WHERE rn = 1)
SELECT f.game_id, f.play_id, f.sequence_number, f.period, f.seconds_remaining, f.home_score,
       f.away_score, f.score_margin, f.abs_score_margin, f.total_score, f.score_margin_per_minute,
       f.is_home_leading, f.is_tied, f.is_late_game, f.is_scoring_play, lab.home_win
FROM f JOIN lab ON lab.game_id = f.game_id
WHERE f.period IS NOT NULL
