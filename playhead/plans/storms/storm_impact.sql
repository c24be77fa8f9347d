-- uses: buffering_minutes, history_bufferings, history_arrivals
WITH hit AS (
    SELECT content_id, region, minute, user_id, min(event_ts) AS hit_ts
    FROM buffering_minutes JOIN history_bufferings USING (content_id, region, minute)
    WHERE events >= 30
    GROUP BY ALL
)
SELECT h.content_id, h.region, h.minute AS window_start,
    count(DISTINCT h.user_id) AS affected_users, count(DISTINCT s.user_id) AS stopped_users,
    stopped_users / affected_users AS stop_share
FROM hit h LEFT JOIN history_arrivals s
    ON s.event_type = 'STOP' AND s.first_of_type
    AND s.user_id = h.user_id AND s.content_id = h.content_id
    AND s.event_ts >= hit_ts AND s.event_ts < h.minute + INTERVAL 3 MINUTE
GROUP BY 1, 2, 3
