-- Ten right-closed probability bins per model, edges i * (1 / 10).
WITH r AS (SELECT *, (SELECT count(*) FROM range(1, 10) t(i) WHERE i * (1.0::DOUBLE / 10) < p) AS bin
           FROM @evaluation_rows@)
SELECT model_path, bin::INTEGER AS bin, bin * (1.0::DOUBLE / 10) AS bin_lower,
       (bin + 1) * (1.0::DOUBLE / 10) AS bin_upper, count(*) AS samples,
       avg(p) AS predicted_probability, avg(y::DOUBLE) AS observed_rate,
       abs(avg(p) - avg(y::DOUBLE)) AS calibration_error
FROM r GROUP BY model_path, bin
