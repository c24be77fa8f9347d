-- uses: raw_logs
SELECT topic, seq, record_key AS key, record_value AS value,
    floor(epoch_us(record_ts) * 0.001)::BIGINT AS ts_ms
FROM raw_logs
