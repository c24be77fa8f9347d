-- The catalog records that list or delete an item.
-- uses: decoded_payloads
SELECT record_key AS content_id, texts['title'] AS title, texts['type'] AS type,
    texts['genre'] AS genre, numbers['duration_seconds'] AS duration_seconds,
    numbers['released_year'] AS released_year, record_value IS NOT NULL AS listed, record_ts, seq
FROM decoded_payloads
WHERE topic = 'catalog' AND record_key IS NOT NULL AND (readable OR record_value IS NULL)
