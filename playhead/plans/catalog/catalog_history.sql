-- uses: catalog_changes
WITH turns AS (
    SELECT *, to_json((listed, title, type, genre, duration_seconds, released_year)) AS state
    FROM catalog_changes
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY content_id ORDER BY record_ts, seq)
)
SELECT content_id, (count(*) FILTER (listed) OVER w)::INT AS version, title, type, genre,
    duration_seconds, released_year, record_ts AS valid_from, lead(record_ts) OVER w AS valid_to
FROM turns
WINDOW w AS (PARTITION BY content_id ORDER BY record_ts, seq)
QUALIFY listed
