-- Every scoring model's metrics beside those recorded at its newest training run.
WITH e AS (SELECT * FROM @evaluation_rows@),
base AS (SELECT model_path, count(*) AS rows, count(DISTINCT game_id) AS games,
                avg((p - y) * (p - y)) AS brier_score,
                avg(-(y * ln(least(greatest(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
                      + (1 - y) * ln(1 - least(greatest(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16))))
                  AS log_loss,
                avg(p) AS mean_probability, avg(y::DOUBLE) AS home_win_rate
         FROM e GROUP BY model_path),
rec AS (SELECT model_path, roc_auc AS recorded_roc_auc, created_at AS recorded_at FROM (
          SELECT *, row_number() OVER (PARTITION BY model_path ORDER BY created_at DESC, run_id DESC) AS rn
          FROM training_runs) WHERE rn = 1)
SELECT b.model_path, b.rows, b.games, b.brier_score, b.log_loss, a.roc_auc, c.calibration_accuracy,
       b.mean_probability, b.home_win_rate, rec.recorded_roc_auc, rec.recorded_at
FROM base b JOIN @roc_auc@ a ON a.model_path = b.model_path
JOIN @calibration_accuracy@ c ON c.model_path = b.model_path
LEFT JOIN rec ON rec.model_path = b.model_path
