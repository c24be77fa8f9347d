-- uses: log_plays, listed_items
SELECT content_id, if(listed, title, 'titre inconnu') AS title,
    if(listed, genre, 'genre inconnu') AS genre, minute - to_minutes(back) AS window_start,
    minute + to_minutes(10 - back) AS window_end, count(*) AS count
FROM log_plays LEFT JOIN listed_items USING (content_id), range(10) AS steps(back)
WHERE record_ts < minute + to_minutes(10 - back + 180)
GROUP BY ALL
