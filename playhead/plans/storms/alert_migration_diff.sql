-- uses: valid_events
WITH bufferings AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY record_ts, seq) > 1 AS repeated
    FROM valid_events
    WHERE event_type = 'BUFFERING'
), arrived AS (
    SELECT content_id, region, date_trunc('minute', record_ts) AS window_start,
        count(*) AS records, count(*) FILTER (repeated) AS again
    FROM bufferings
    GROUP BY ALL
), happened AS (
    SELECT content_id, region, date_trunc('minute', event_ts) AS window_start, count(*) AS events
    FROM bufferings
    WHERE NOT repeated AND record_ts < date_trunc('minute', event_ts) + INTERVAL 3 MINUTES
    GROUP BY ALL
)
SELECT content_id, region, window_start, coalesce(records, 0) AS by_arrival,
    coalesce(again, 0) AS repeats, coalesce(events, 0) AS by_event_time,
    CASE WHEN by_event_time < 30 THEN 'lost' WHEN by_arrival < 30 THEN 'gained' ELSE 'kept' END
        AS change
FROM arrived FULL JOIN happened USING (content_id, region, window_start)
WHERE greatest(by_arrival, by_event_time) >= 30
