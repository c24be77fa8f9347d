-- The start of the last seven days of arrivals.
-- uses: event_history
SELECT max(record_ts)::DATE - INTERVAL 6 DAY AS cutoff FROM event_history
