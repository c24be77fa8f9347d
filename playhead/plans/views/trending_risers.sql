-- uses: history_plays, listed_items
WITH hourly AS (
    SELECT content_id, date_trunc('hour', event_ts) AS hour_start, count(*) AS views
    FROM history_plays
    GROUP BY ALL
), compared AS (
    SELECT h.*, coalesce(p.views, 0) AS previous_views
    FROM hourly h LEFT JOIN hourly p
        ON p.content_id = h.content_id AND p.hour_start = h.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start,
    row_number() OVER (
        PARTITION BY hour_start ORDER BY previous_views - views, content_id)::INT AS rank,
    content_id, if(listed, title, 'titre inconnu') AS title,
    if(listed, genre, 'genre inconnu') AS genre, views, previous_views
FROM compared LEFT JOIN listed_items USING (content_id)
WHERE views > previous_views
QUALIFY rank <= 10
