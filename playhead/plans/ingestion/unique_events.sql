-- uses: history_arrivals
SELECT event_id, event_type, user_id, content_id, device, region, position_seconds, bitrate_kbps,
    event_ts, record_ts, seq, count(*) OVER (PARTITION BY event_id) AS copies
FROM history_arrivals
QUALIFY first_of_id
