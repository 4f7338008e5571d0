-- Per load-test run: counts, throughput and exact latency statistics of successes.
WITH runs AS (
  SELECT run_id, count(*) AS requests, count(*) FILTER (WHERE ok) AS successes,
         (max(epoch_us(started_at)::DOUBLE + latency_ms * 1000.0) - min(epoch_us(started_at))::DOUBLE) / 1e6
           AS elapsed_seconds,
         avg(latency_ms) FILTER (WHERE ok) AS mean_ms, max(latency_ms) FILTER (WHERE ok) AS max_ms
  FROM request_log GROUP BY run_id),
ranked AS (SELECT run_id, latency_ms, row_number() OVER (PARTITION BY run_id ORDER BY latency_ms) - 1 AS i
           FROM request_log WHERE ok),
pick AS (SELECT r.run_id,
                max(k.latency_ms) FILTER (WHERE k.i = round_even((r.successes - 1) * 0.5, 0)) AS p50,
                max(k.latency_ms) FILTER (WHERE k.i = round_even((r.successes - 1) * 0.95, 0)) AS p95,
                max(k.latency_ms) FILTER (WHERE k.i = round_even((r.successes - 1) * 0.99, 0)) AS p99
         FROM runs r JOIN ranked k ON k.run_id = r.run_id GROUP BY r.run_id)
SELECT r.run_id, r.requests, r.successes, r.requests - r.successes AS failures, r.elapsed_seconds,
       CASE WHEN r.elapsed_seconds > 0 THEN r.successes / r.elapsed_seconds ELSE 0.0 END AS throughput_rps,
       coalesce(r.mean_ms, 0.0) AS mean_ms, coalesce(p.p50, 0.0) AS p50_ms,
       coalesce(p.p95, 0.0) AS p95_ms, coalesce(p.p99, 0.0) AS p99_ms, coalesce(r.max_ms, 0.0) AS max_ms
FROM runs r LEFT JOIN pick p ON p.run_id = r.run_id
