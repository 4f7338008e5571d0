-- Mean negative log-likelihood per model, p clipped to [eps, 1 - eps].
SELECT model_path, count(*) AS rows,
       avg(-(y * ln(least(greatest(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16))
             + (1 - y) * ln(1 - least(greatest(p, 2.220446049250313e-16), 1 - 2.220446049250313e-16))))
         AS log_loss
FROM @evaluation_rows@ GROUP BY model_path
