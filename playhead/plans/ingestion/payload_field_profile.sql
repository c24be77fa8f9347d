-- uses: payloads
SELECT field_name,
    CASE token[1]
        WHEN '"' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array' WHEN 'n' THEN 'null'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number'
    END AS json_type,
    field_name IN ('event_id', 'event_type', 'user_id', 'content_id', 'device', 'region',
        'position_seconds', 'bitrate_kbps', 'timestamp') AS known,
    count(*) AS records, min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM (
    SELECT record_ts, unnest(map_keys(fields)) AS field_name, unnest(map_values(fields)) AS token
    FROM payloads
    WHERE topic = 'playback.events'
)
GROUP BY ALL
