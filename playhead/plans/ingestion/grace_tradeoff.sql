-- uses: history_arrivals
SELECT event_type, grace_minutes, count(*) AS events,
    count(*) FILTER (record_ts >= minute + to_minutes(1 + grace_minutes)) AS lost,
    lost / events AS lost_share
FROM history_arrivals, unnest([0, 1, 2, 5, 30, 60, 120, 180, 360]) AS graces(grace_minutes)
WHERE first_of_type
GROUP BY event_type, grace_minutes
