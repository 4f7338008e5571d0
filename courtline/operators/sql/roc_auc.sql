-- Exact AUC per model: positives beat lower-scored negatives, ties count half.
WITH c AS (SELECT model_path, p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
           FROM @evaluation_rows@ GROUP BY model_path, p),
r AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_path ORDER BY p
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM c)
SELECT model_path, sum(pos)::BIGINT AS positives, sum(neg)::BIGINT AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (below + neg / 2.0)) / (sum(pos)::DOUBLE * sum(neg)) END AS roc_auc
FROM r GROUP BY model_path
