-- One minus the sample-weighted calibration error per model.
SELECT model_path, sum(samples)::BIGINT AS samples,
       1 - sum(samples * calibration_error) / sum(samples) AS calibration_accuracy
FROM @calibration_bins@ GROUP BY model_path
