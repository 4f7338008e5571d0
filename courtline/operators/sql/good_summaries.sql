-- Summary fetches marked good: no fetch error and a payload that parses as a JSON object.
SELECT *, (error IS NULL AND coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END, false)) AS good
FROM summaries
