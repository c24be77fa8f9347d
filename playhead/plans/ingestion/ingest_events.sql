-- uses: classified_records, valid_events
SELECT r.seq, r.record_key, r.record_ts, r.reason, v.* EXCLUDE (seq, record_ts)
FROM classified_records r LEFT JOIN valid_events v ON r.seq = v.seq
