-- uses: history_arrivals
WITH plays AS (
    SELECT p.event_id, device, p.region,
        bool_or(e.event_type = 'BUFFERING' AND e.event_ts < p.event_ts + to_seconds(30)) AS stalled,
        bool_or(e.event_type = 'HEARTBEAT' AND e.event_ts < p.event_ts + to_seconds(60)) AS stayed
    FROM history_arrivals p JOIN history_arrivals e USING (user_id, content_id, device)
    WHERE p.event_type = 'PLAY' AND p.first_of_type AND e.first_of_type AND e.event_ts >= p.event_ts
    GROUP BY ALL
)
SELECT device, region, stalled, count(*) AS plays, count(*) FILTER (NOT stayed) AS exits
FROM plays
GROUP BY ALL
