-- The archive's records as they are published.
-- uses: archived_lines
SELECT folder, file_name, line_no, topic, coalesce(key, '') AS key, value,
    epoch_ms(coalesce(ts_ms, 0)::BIGINT) AS record_ts
FROM archived_lines
WHERE kind = 'record'
