-- The decoded events, with their times as UTC wall-clock time.
SELECT * REPLACE (
    event_ts AT TIME ZONE 'UTC' AS event_ts,
    record_ts AT TIME ZONE 'UTC' AS record_ts
)
FROM playback_events
