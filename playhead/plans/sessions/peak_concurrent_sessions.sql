-- uses: history_sessions
WITH hours AS (
    SELECT *,
        unnest(generate_series(date_trunc('hour', session_start), session_end, INTERVAL 1 HOUR))
            AS hour_start
    FROM history_sessions
), levels AS (
    SELECT hour_start, moment, count(*) AS sessions,
        count(*) FILTER (moment BETWEEN session_start AND session_end) AS level
    FROM (SELECT DISTINCT hour_start, greatest(hour_start, session_start) AS moment FROM hours)
    JOIN hours USING (hour_start)
    GROUP BY ALL
)
SELECT hour_start, sessions, level AS peak, moment AS peak_ts
FROM levels
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY level DESC, moment) = 1
