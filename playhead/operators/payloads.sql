-- Each raw record with `fields`: the first token of every top-level value of the JSON object that
-- its payload begins with, by name. `fields` is null if it begins with no well-formed object.
-- uses: raw_logs
WITH tokens AS (
    SELECT topic, seq, unnest(parts) AS token, generate_subscripts(parts, 1) AS n
    FROM (
        SELECT topic, seq,
            regexp_extract_all(record_value, '"(?:[^"\\]|\\.)*"|[\w.+-]+|[^ \t\r\n]') AS parts
        FROM raw_logs
    )
    WHERE parts[1] = '{'
), nested AS (
    SELECT *, lag(token) OVER w AS prior, lead(token) OVER w AS next,
        sum((token IN ('{', '['))::INT - (token IN ('}', ']'))::INT) OVER w AS depth
    FROM tokens
    WINDOW w AS (PARTITION BY topic, seq ORDER BY n)
), leading_object AS (
    SELECT * FROM nested
    QUALIFY n <= min(n) FILTER (depth = 0) OVER (PARTITION BY topic, seq)
), well_formed AS (
    SELECT topic, seq FROM leading_object
    GROUP BY ALL
    HAVING json_valid(string_agg(token, ' ' ORDER BY n)) AND NOT bool_or(
        regexp_matches(token, '(?i)^-?(nan|inf)') OR (token = ',' AND next IN ('}', ']')))
), members AS (
    SELECT topic, seq, try_cast(prior AS JSON) ->> '$' AS name, arg_max(next, n) AS token
    FROM leading_object JOIN well_formed USING (topic, seq)
    WHERE leading_object.token = ':' AND depth = 1
    GROUP BY ALL
), objects AS (
    SELECT topic, seq,
        coalesce(map_from_entries(list((name, token)) FILTER (name IS NOT NULL)), MAP {}) AS fields
    FROM well_formed LEFT JOIN members USING (topic, seq)
    GROUP BY ALL
)
SELECT * FROM raw_logs LEFT JOIN objects USING (topic, seq)
