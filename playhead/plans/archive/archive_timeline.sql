-- uses: archived_records
SELECT row_number() OVER (ORDER BY record_ts, file_name, folder, line_no) AS "position",
    folder, topic, line_no, record_ts
FROM archived_records
