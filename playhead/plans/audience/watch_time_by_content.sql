-- uses: history_arrivals, listed_items
SELECT event_ts::DATE AS day, content_id, if(listed, title, 'titre inconnu') AS title,
    if(listed, genre, 'genre inconnu') AS genre, count(*) FILTER (event_type = 'PLAY') AS plays,
    30 * count(*) FILTER (event_type = 'HEARTBEAT') AS watch_seconds,
    count(DISTINCT user_id) AS viewers
FROM history_arrivals LEFT JOIN listed_items USING (content_id)
WHERE first_of_type
GROUP BY ALL
