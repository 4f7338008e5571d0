-- Mean squared error of stored probabilities per model.
SELECT model_path, count(*) AS rows, avg((p - y) * (p - y)) AS brier_score
FROM @evaluation_rows@ GROUP BY model_path
