-- Each raw record with `readable`, and maps of its known fields as `texts` and as `numbers`.
-- uses: payloads
WITH known(topic, text_names, integer_names) AS (
    VALUES
        ('playback.events',
            ['event_id', 'event_type', 'user_id', 'content_id', 'device', 'region', 'timestamp'],
            ['position_seconds', 'bitrate_kbps']),
        ('catalog', ['content_id', 'title', 'type', 'genre'], ['duration_seconds', 'released_year'])
), members AS (
    SELECT topic, seq, unnest(map_keys(fields)) AS name, unnest(map_values(fields)) AS token
    FROM payloads
), typed AS (
    SELECT topic, seq, name, token, name IN integer_names AS is_integer,
        if(token[1] = '"', try_cast(token AS JSON) ->> '$', token) AS text,
        CASE
            WHEN token[1] <> '"' THEN try_cast(trunc(try_cast(token AS DOUBLE)) AS INT)
            WHEN regexp_full_match(text, '[+-]?\d+') THEN try_cast(text AS INT)
        END AS number
    FROM members JOIN known USING (topic)
    WHERE token <> 'null' AND (name IN text_names OR name IN integer_names)
), decoded AS (
    SELECT topic, seq,
        map_from_entries(list((name, text))) AS texts,
        map_from_entries(list((name, number))) AS numbers,
        bool_or(token IN ('{', '[') OR (is_integer AND number IS NULL AND text <> '')) AS mistyped
    FROM typed
    GROUP BY ALL
)
SELECT *, fields IS NOT NULL AND mistyped IS NOT TRUE AS readable
FROM payloads LEFT JOIN decoded USING (topic, seq)
