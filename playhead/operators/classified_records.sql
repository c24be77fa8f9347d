-- Each player record with its decoded fields, its faults and its reject reason.
-- uses: decoded_payloads
SELECT seq, record_key, record_value, record_ts, readable,
    texts['event_id'] AS event_id, texts['event_type'] AS event_type, texts['user_id'] AS user_id,
    texts['content_id'] AS content_id, texts['device'] AS device, texts['region'] AS region,
    numbers['position_seconds'] AS position_seconds, numbers['bitrate_kbps'] AS bitrate_kbps,
    texts['timestamp'] AS stamp,
    regexp_extract(
        stamp,
        '^(\d{4}-\d\d-\d\d)T(\d\d:[0-5]\d:[0-5]\d)(?:\.(\d{1,9}))?(?:Z|([+-])(\d\d):([0-5]\d))$',
        ['date', 'clock', 'fraction', 'sign', 'hours', 'minutes']) AS iso,
    60 * ('0' || iso['hours'])::INT + ('0' || iso['minutes'])::INT AS zone_minutes,
    CASE WHEN iso['clock'] < '24' AND zone_minutes <= 18 * 60 THEN
        try_cast(iso['date'] || ' ' || iso['clock'] AS TIMESTAMP)
        + to_microseconds(rpad(iso['fraction'], 6, '0')::INT)
        - to_minutes(if(iso['sign'] = '-', -zone_minutes, zone_minutes))
    END AS event_ts,
    (event_id || event_type || user_id || content_id || stamp) IS NULL AS missing_field,
    (position_seconds >= 0) IS NOT TRUE AS bad_position,
    stamp IS NOT NULL AND event_ts IS NULL AS bad_timestamp,
    (event_type IN ('PLAY', 'PAUSE', 'HEARTBEAT', 'BUFFERING', 'STOP')
        AND device IN ('TV', 'MOBILE', 'WEB', 'CONSOLE')
        AND region IN ('EU-FR', 'EU-DE', 'EU-ES', 'US-EAST', 'US-WEST', 'APAC')
    ) IS NOT TRUE AS bad_enum,
    CASE
        WHEN NOT readable THEN 'unreadable'
        WHEN missing_field THEN 'missing_field'
        WHEN bad_position OR bad_timestamp THEN 'out_of_range'
        WHEN bad_enum THEN 'unknown_enum'
    END AS reason
FROM decoded_payloads
WHERE topic = 'playback.events'
