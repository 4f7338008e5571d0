-- Per event, the newest good fetch and its good and total fetch counts.
SELECT event_id, fetch_id, fetched_at, good_fetches, all_fetches FROM (
  SELECT event_id, fetch_id, fetched_at, good,
         count(*) FILTER (WHERE good) OVER (PARTITION BY event_id) AS good_fetches,
         count(*) OVER (PARTITION BY event_id) AS all_fetches,
         row_number() OVER (PARTITION BY event_id ORDER BY good DESC, fetched_at DESC, fetch_id DESC) AS rn
  FROM @good_summaries@)
WHERE rn = 1 AND good
