-- The valid events of the raw log, repeats included.
-- uses: classified_records
SELECT seq, record_ts, event_id, event_type, user_id, content_id, device, region,
    position_seconds, bitrate_kbps, event_ts
FROM classified_records
WHERE reason IS NULL
