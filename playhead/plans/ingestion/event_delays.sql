-- All delays from event to arrival in milliseconds, per region and device.
-- uses: history_arrivals
SELECT region, device, list(floor((epoch_us(record_ts) - epoch_us(event_ts)) / 1000)) AS delays
FROM history_arrivals
WHERE first_of_id
GROUP BY ALL
