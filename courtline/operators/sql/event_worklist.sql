-- Every event with a landed summary plus every id on the landed scoreboards, in text order.
SELECT event_id, CAST(row_number() OVER (ORDER BY event_id) AS INTEGER) AS position FROM (
  SELECT event_id FROM summaries UNION SELECT event_id FROM @scoreboard_event_ids@)
