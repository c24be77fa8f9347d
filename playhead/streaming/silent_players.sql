-- uses: history_arrivals
SELECT event_id, user_id, content_id, device, position_seconds, record_ts
FROM history_arrivals
WHERE first_of_id AND record_ts <= event_ts + INTERVAL 2 MINUTE
QUALIFY event_type IN ('PLAY', 'HEARTBEAT', 'BUFFERING')
    AND record_ts + INTERVAL 90 SECOND < coalesce(
        lead(record_ts) OVER (PARTITION BY user_id, content_id, device ORDER BY record_ts, seq),
        max(record_ts) OVER ())
