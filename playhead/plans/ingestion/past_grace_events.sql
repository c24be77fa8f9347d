-- uses: history_arrivals
WITH clocked AS (
    SELECT *, if(event_type = 'PLAY', 10, 1) AS size, if(event_type = 'PLAY', 180, 2) AS grace,
        max(event_ts) OVER (PARTITION BY event_type ORDER BY record_ts, seq) AS stream_ts
    FROM history_arrivals
    WHERE first_of_type AND event_type IN ('PLAY', 'BUFFERING')
)
SELECT seq, event_type, event_ts, stream_ts, count(*)::INT AS windows_missed
FROM clocked JOIN range(10) AS steps(back) ON back < size
WHERE stream_ts >= minute + to_minutes(size - back + grace)
GROUP BY ALL
