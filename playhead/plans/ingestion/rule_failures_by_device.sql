-- uses: classified_records
SELECT date_trunc('hour', record_ts) AS hour_start,
    if(readable AND r.device IN ('TV', 'MOBILE', 'WEB', 'CONSOLE'), r.device, 'UNKNOWN') AS device,
    count(*) AS records, count(reason) AS rejected, count(*) FILTER (NOT readable) AS unreadable,
    count(*) FILTER (readable AND missing_field) AS missing_field,
    count(*) FILTER (readable AND bad_position) AS bad_position,
    count(*) FILTER (readable AND bad_timestamp) AS bad_timestamp,
    count(*) FILTER (readable AND bad_enum) AS bad_enum
FROM classified_records r
GROUP BY 1, 2
