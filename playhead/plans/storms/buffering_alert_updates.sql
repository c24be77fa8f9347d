-- uses: valid_events
SELECT content_id, region, date_trunc('minute', record_ts) AS window_start,
    window_start + INTERVAL 1 MINUTE AS window_end,
    row_number() OVER (PARTITION BY content_id, region, window_start ORDER BY record_ts, seq)
        AS buffering_count,
    seq, record_ts
FROM valid_events
WHERE event_type = 'BUFFERING'
QUALIFY buffering_count >= 30
