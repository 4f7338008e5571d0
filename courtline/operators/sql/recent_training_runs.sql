-- The 10 most recent training runs.
SELECT CAST(row_number() OVER (ORDER BY created_at DESC NULLS LAST, run_id) AS INTEGER) AS position,
       run_id, created_at, model_path, train_games, test_games, train_rows, test_rows,
       brier_score, log_loss, roc_auc, calibration_accuracy
FROM training_runs ORDER BY created_at DESC NULLS LAST, run_id LIMIT 10
