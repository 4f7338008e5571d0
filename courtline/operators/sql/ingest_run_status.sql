-- Current row of each ingest run: closing rows beat opening ones.
SELECT run_id, started_at, finished_at, source, requested_events, successful_events, total_plays,
       status, error,
       CASE WHEN finished_at IS NULL THEN NULL
            ELSE CAST(trunc((epoch_us(finished_at) - epoch_us(started_at)) / 1000000.0) AS BIGINT) END
         AS duration_seconds
FROM (SELECT *, row_number() OVER (PARTITION BY run_id
                                   ORDER BY (status <> 'running') DESC, finished_at DESC NULLS LAST,
                                            status DESC) AS rn
      FROM ingest_runs)
WHERE rn = 1
