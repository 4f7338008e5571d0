-- The document ingest loads for each event: its newest good fetch.
SELECT s.event_id, s.fetch_id, s.fetched_at, s.payload::JSON AS j
FROM summaries s JOIN @latest_summaries@ l ON l.fetch_id = s.fetch_id
