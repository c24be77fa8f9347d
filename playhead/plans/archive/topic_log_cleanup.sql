-- uses: raw_logs, catalog_changes
SELECT topic, seq, record_key, record_value, record_ts
FROM raw_logs
WHERE topic = 'playback.events'
        AND record_ts >= (SELECT max(record_ts) FROM raw_logs) + INTERVAL 12 HOUR - INTERVAL 24 HOUR
    OR topic = 'catalog' AND seq IN (
        SELECT last(seq ORDER BY record_ts, seq) FROM catalog_changes GROUP BY content_id
    )
