-- Events requested and loadable, plays in their current documents, failed fetches.
SELECT (SELECT count(DISTINCT event_id) FROM summaries) AS requested_events,
       (SELECT count(*) FROM @current_documents@) AS successful_events,
       (SELECT CAST(coalesce(sum(CASE WHEN json_type(j, '$.plays') = 'ARRAY'
                                      THEN json_array_length(j, '$.plays') ELSE 0 END), 0) AS BIGINT)
        FROM @current_documents@) AS total_plays,
       (SELECT count(*) FROM @good_summaries@ WHERE NOT good) AS failed_fetches
