-- uses: history_arrivals
WITH kept AS (
    SELECT * FROM history_arrivals
    WHERE first_of_type AND record_ts <= event_ts + INTERVAL 180 MINUTE
)
SELECT p.event_id, user_id, content_id, p.event_ts, count(*) AS stalls,
    min(b.event_ts) AS first_stall_ts
FROM kept p JOIN kept b USING (user_id, content_id, device)
WHERE p.event_type = 'PLAY' AND b.event_type = 'BUFFERING'
    AND b.event_ts >= p.event_ts AND b.event_ts < p.event_ts + INTERVAL 30 SECOND
GROUP BY ALL
