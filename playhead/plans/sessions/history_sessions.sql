-- The history's sessions, with their first device and their number of contents.
-- uses: history_arrivals
WITH marked AS (
    SELECT *, event_ts > lag(event_ts) OVER w + INTERVAL 30 MINUTE AS after_gap
    FROM history_arrivals
    WHERE first_of_id
    WINDOW w AS (PARTITION BY user_id ORDER BY event_ts, event_id)
), numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY user_id ORDER BY event_ts) AS session
    FROM marked
)
SELECT user_id, min(event_ts) AS session_start, max(event_ts) AS session_end,
    (epoch_us(session_end) - epoch_us(session_start)) // 1000 AS duration_ms,
    count(*) AS event_count, last(content_id ORDER BY event_ts, event_id) AS last_content_id,
    first(device ORDER BY event_ts, event_id) AS device, count(DISTINCT content_id) AS contents
FROM numbered
GROUP BY user_id, session
