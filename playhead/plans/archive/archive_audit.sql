-- uses: archived_lines
WITH stepped AS (
    SELECT *, kind = 'record' AND ts_ms IS NOT NULL AS timed,
        ts_ms < lag(ts_ms) OVER (PARTITION BY folder, file_name, timed ORDER BY line_no) AS backward
    FROM archived_lines
)
SELECT folder, file_name, count(*) FILTER (kind = 'blank') AS blank_lines,
    count(*) FILTER (kind = 'malformed') AS malformed_lines,
    count(*) FILTER (kind = 'record') AS records,
    count(*) FILTER (kind = 'record' AND NOT timed) AS untimed,
    count(*) FILTER (timed AND backward) AS backward_steps,
    malformed_lines = 0 AND untimed = 0 AND backward_steps = 0 AS clean
FROM stepped
GROUP BY folder, file_name
