-- uses: history_bufferings
SELECT content_id, region, window_start, count(*) FILTER (minute = window_start) AS by_event_time,
    count(*) FILTER (minute = window_start AND record_ts < minute + INTERVAL 3 MINUTE)
        AS within_grace,
    count(*) FILTER (date_trunc('minute', record_ts) = window_start) AS by_record_time
FROM (
    SELECT *, unnest(list_distinct([minute, date_trunc('minute', record_ts)])) AS window_start
    FROM history_bufferings
)
GROUP BY ALL
