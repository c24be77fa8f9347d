-- uses: history_plays, catalog_changes
SELECT event_id, p.content_id, p.record_ts, c.listed IS TRUE AS listed,
    if(c.listed, title, 'titre inconnu') AS title, if(c.listed, genre, 'genre inconnu') AS genre
FROM history_plays p
LEFT JOIN catalog_changes c ON p.content_id = c.content_id AND c.record_ts <= p.record_ts
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY c.record_ts DESC, c.seq DESC) = 1
