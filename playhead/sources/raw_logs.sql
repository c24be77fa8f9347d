-- Both raw logs, told apart by their topic.
SELECT * REPLACE (record_ts AT TIME ZONE 'UTC' AS record_ts)
FROM (
    SELECT 'playback.events' AS topic, * FROM playback_records
    UNION ALL
    SELECT 'catalog', * FROM catalog_records
)
