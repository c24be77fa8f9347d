-- uses: history_arrivals, log_arrivals
SELECT event_id, event_type, user_id, content_id, device, region, position_seconds, bitrate_kbps,
    event_ts, record_ts, origin
FROM (
    SELECT *, 'stored' AS origin FROM history_arrivals
    UNION ALL BY NAME
    SELECT *, 'inserted' AS origin FROM log_arrivals ANTI JOIN history_arrivals USING (event_id)
)
WHERE first_of_id
