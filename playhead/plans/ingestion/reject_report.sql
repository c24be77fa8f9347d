-- uses: classified_records
SELECT outcome AS reason, count(seq) AS records, records / nullif(sum(records) OVER (), 0) AS share
FROM unnest(['unreadable', 'missing_field', 'out_of_range', 'unknown_enum', 'valid']) AS o(outcome)
LEFT JOIN classified_records r ON outcome = coalesce(r.reason, 'valid')
GROUP BY outcome
