-- uses: decoded_payloads
SELECT seq, record_key, record_ts, record_value AS raw
FROM decoded_payloads
WHERE topic = 'catalog' AND record_value IS NOT NULL AND NOT readable
