-- uses: classified_records
SELECT * FROM (
    SELECT seq, reason, event_id,
        translate(trim(event_type, ' '), small, upper(small)) AS event_type,
        coalesce(user_id, nullif(record_key, '')) AS user_id, content_id,
        translate(trim(device, ' '), small, upper(small)) AS device,
        translate(trim(region, ' '), small, upper(small)) AS region,
        position_seconds, bitrate_kbps, event_ts
    FROM (SELECT *, 'abcdefghijklmnopqrstuvwxyz' AS small FROM classified_records)
    WHERE reason <> 'unreadable'
)
WHERE (event_id || user_id || content_id) IS NOT NULL AND event_ts IS NOT NULL
    AND position_seconds >= 0
    AND event_type IN ('PLAY', 'PAUSE', 'HEARTBEAT', 'BUFFERING', 'STOP')
    AND device IN ('TV', 'MOBILE', 'WEB', 'CONSOLE')
    AND region IN ('EU-FR', 'EU-DE', 'EU-ES', 'US-EAST', 'US-WEST', 'APAC')
