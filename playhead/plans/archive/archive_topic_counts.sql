-- uses: archived_lines
SELECT topic, count(*) AS records, epoch_ms(min(ts_ms)::BIGINT) AS first_ts,
    epoch_ms(max(ts_ms)::BIGINT) AS last_ts
FROM archived_lines
WHERE kind = 'record'
GROUP BY ROLLUP (topic)
