-- The history's events, marked if they are their id's first overall or within their type.
-- uses: event_history
SELECT *, date_trunc('minute', event_ts) AS minute,
    row_number() OVER (PARTITION BY event_id ORDER BY record_ts, seq) = 1 AS first_of_id,
    row_number() OVER (PARTITION BY event_id, event_type ORDER BY record_ts, seq) = 1
        AS first_of_type
FROM event_history
