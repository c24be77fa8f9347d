-- uses: logged_storm_minutes
SELECT incident_id, count(fired_ts) > 0 AS detected, count(fired_ts) AS alert_minutes,
    min(fired_ts) AS first_fired_ts, max(events) FILTER (events >= 30) AS peak_count
FROM logged_storm_minutes
GROUP BY ALL
