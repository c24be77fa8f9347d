-- uses: classified_records, log_arrivals
SELECT date_trunc('hour', r.record_ts) AS hour_start, count(*) AS records,
    count(reason) AS rejected, count(*) FILTER (first_of_id) AS accepted,
    count(*) FILTER (NOT first_of_id) AS duplicates,
    count(*) FILTER (first_of_id AND a.record_ts >= a.event_ts + INTERVAL 30 MINUTE) AS late
FROM classified_records r LEFT JOIN log_arrivals a USING (seq)
GROUP BY ALL
