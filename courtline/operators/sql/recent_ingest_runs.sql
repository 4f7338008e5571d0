-- The 20 most recently started runs.
SELECT CAST(row_number() OVER (ORDER BY started_at DESC NULLS LAST, run_id) AS INTEGER) AS position,
       run_id, started_at, finished_at, source, requested_events, successful_events, total_plays,
       status, error
FROM @ingest_run_status@
ORDER BY started_at DESC NULLS LAST, run_id LIMIT 20
