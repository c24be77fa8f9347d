-- uses: alerts_within_grace, log_arrivals
SELECT * FROM alerts_within_grace
WHERE window_end + INTERVAL 2 MINUTE
    <= (SELECT max(record_ts) FROM log_arrivals WHERE event_type = 'BUFFERING' AND first_of_type)
