-- uses: event_history
SELECT event_id, if(count(DISTINCT variant) = 1, 'repeat', 'collision') AS kind,
    count(*) AS copies, count(DISTINCT variant) AS variants, count(DISTINCT user_id) AS users,
    min(record_ts) AS first_record_ts, max(record_ts) AS last_record_ts
FROM (
    SELECT *, (event_type, user_id, content_id, device, region, position_seconds, bitrate_kbps,
        event_ts) AS variant
    FROM event_history
)
GROUP BY event_id
HAVING copies > 1
