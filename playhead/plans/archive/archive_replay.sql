-- uses: archived_records
SELECT folder, topic, key, value, record_ts FROM archived_records
