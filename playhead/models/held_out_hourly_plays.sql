-- Each region's plays in every hour of the last week, and in the same hour a week earlier.
-- uses: history_plays, holdout
WITH counts AS (
    SELECT region, date_trunc('hour', event_ts) AS hour_start, count(*) AS plays
    FROM history_plays
    GROUP BY ALL
), hours AS (
    SELECT DISTINCT region, cutoff + to_hours(unnest(range(168))) AS hour_start
    FROM counts c JOIN holdout ON c.hour_start < cutoff
)
SELECT h.*, coalesce(c.plays, 0) AS actual, coalesce(e.plays, 0) AS week_earlier
FROM hours h
LEFT JOIN counts c USING (region, hour_start)
LEFT JOIN counts e ON e.region = h.region AND e.hour_start = h.hour_start - INTERVAL 7 DAY
ORDER BY ALL
