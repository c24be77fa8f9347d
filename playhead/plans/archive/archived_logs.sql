-- The archive's records in the form of the raw logs.
-- uses: archived_records
SELECT topic, row_number() OVER (ORDER BY folder, line_no, topic) AS seq, key AS record_key,
    value AS record_value, record_ts
FROM archived_records
