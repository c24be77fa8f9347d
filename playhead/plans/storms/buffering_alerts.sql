-- uses: log_arrivals
SELECT content_id, region, minute AS window_start, minute + INTERVAL 1 MINUTE AS window_end,
    count(*) AS buffering_count
FROM log_arrivals
WHERE event_type = 'BUFFERING' AND first_of_type
GROUP BY ALL
HAVING count(*) >= 30
