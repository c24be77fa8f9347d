-- uses: classified_records
SELECT time_bucket(INTERVAL 10 MINUTE, record_ts) AS window_start, count(*) AS records,
    count(*) FILTER (reason = 'unreadable') AS unreadable,
    count(*) FILTER (reason = 'missing_field') AS missing_field,
    count(*) FILTER (reason = 'out_of_range') AS out_of_range,
    count(*) FILTER (reason = 'unknown_enum') AS unknown_enum,
    count(reason) / count(*) AS reject_share
FROM classified_records
GROUP BY ALL
