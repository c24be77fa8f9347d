-- Each line of a .jsonl file as a record, a blank line or a malformed one.
WITH parsed AS (
    SELECT *, trim(line_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS text,
        regexp_replace(text, '"([^"\\]|\\.)*"', '""', 'g') AS bare,
        CASE WHEN json_valid(text) AND NOT regexp_matches(bare, '(?i),\s*[}\]]|nan|inf')
            THEN text END::JSON AS doc
    FROM archive_lines
    WHERE ends_with(file_name, '.jsonl')
)
SELECT folder, file_name, line_no, file_name[:-7] AS topic,
    try_cast(doc ->> 'ts_ms' AS HUGEINT) AS ts_ms,
    CASE
        WHEN text = '' THEN 'blank'
        WHEN json_type(doc) = 'OBJECT'
            AND coalesce(json_type(doc, 'key'), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(json_type(doc, 'value'), 'NULL') IN ('VARCHAR', 'NULL')
            AND coalesce(json_type(doc, 'ts_ms'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
            AND coalesce(ts_ms, 0) BETWEEN 0 AND 253402300799999 THEN 'record'
        ELSE 'malformed'
    END AS kind,
    doc ->> 'key' AS key,
    if(json_exists(doc, 'value'), doc ->> 'value', '') AS value
FROM parsed
