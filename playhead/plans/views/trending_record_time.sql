-- uses: log_plays, listed_items
SELECT content_id, if(listed, title, 'titre inconnu') AS title,
    if(listed, genre, 'genre inconnu') AS genre,
    date_trunc('minute', record_ts) - to_minutes(back) AS window_start,
    date_trunc('minute', record_ts) + to_minutes(10 - back) AS window_end, count(*) AS count
FROM log_plays LEFT JOIN listed_items USING (content_id), range(10) AS steps(back)
GROUP BY ALL
