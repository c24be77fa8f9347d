-- uses: history_arrivals
WITH compared AS (
    SELECT *, event_type = 'HEARTBEAT' AND bitrate_kbps > 0 AS rated,
        bitrate_kbps < lag(bitrate_kbps) OVER w
            AND event_ts <= lag(event_ts) OVER w + INTERVAL 60 SECOND AS lowered
    FROM history_arrivals
    WHERE first_of_id
    WINDOW w AS (PARTITION BY rated, user_id, content_id, device ORDER BY event_ts, event_id)
)
SELECT event_ts::DATE AS day, region, device,
    count(*) FILTER (event_type = 'HEARTBEAT') AS heartbeats,
    count(*) FILTER (event_type = 'BUFFERING') AS bufferings,
    120 * bufferings / nullif(heartbeats, 0) AS bufferings_per_hour,
    avg(bitrate_kbps) FILTER (rated) AS mean_bitrate,
    count(*) FILTER (rated AND lowered) AS downshifts
FROM compared
GROUP BY 1, 2, 3
