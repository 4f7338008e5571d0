-- Headline row of the season report.
SELECT (SELECT count(*) FROM games) AS games,
       (SELECT count(home_win_probability) FROM @play_log@) AS scored_plays,
       (SELECT avg(win_probability_swing) FROM @games_with_stats@) AS avg_swing,
       t.calibration_accuracy, t.roc_auc, t.model_path
FROM (SELECT 1) one
LEFT JOIN (SELECT * FROM training_runs ORDER BY created_at DESC, run_id DESC LIMIT 1) t ON true
