-- uses: history_sessions
SELECT session_start::DATE AS day, device, count(*) AS sessions, count(DISTINCT user_id) AS users,
    list(duration_ms ORDER BY duration_ms)[(50 * count(*) + 99) // 100] AS median_ms,
    list(duration_ms ORDER BY duration_ms)[(95 * count(*) + 99) // 100] AS p95_ms,
    avg(contents) AS mean_contents
FROM history_sessions
GROUP BY ALL
