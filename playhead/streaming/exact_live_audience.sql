-- uses: event_history
SELECT region, date_trunc('minute', event_ts) - to_minutes(back) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end, count(DISTINCT user_id) AS viewers
FROM event_history, range(10) AS steps(back)
WHERE record_ts < window_end + INTERVAL 180 MINUTE
GROUP BY 1, 2
