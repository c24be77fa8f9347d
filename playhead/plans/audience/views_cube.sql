-- uses: history_plays, listed_items
SELECT grouping(day, genre, region, device)::INT AS rolled_up, day, genre, region, device,
    count(*) AS views, count(DISTINCT user_id) AS viewers
FROM (
    SELECT event_ts::DATE AS day, if(listed, genre, 'genre inconnu') AS genre,
        region, device, user_id
    FROM history_plays LEFT JOIN listed_items USING (content_id)
)
GROUP BY CUBE (day, genre, region, device)
HAVING count(*) > 0
