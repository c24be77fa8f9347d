-- uses: history_play_windows, listed_items
WITH counts AS (
    SELECT window_start, window_end, if(listed, genre, 'genre inconnu') AS genre, content_id,
        if(listed, title, 'titre inconnu') AS title, count(*) AS count
    FROM history_play_windows LEFT JOIN listed_items USING (content_id)
    WHERE on_time
    GROUP BY ALL
)
SELECT window_start, window_end, genre,
    row_number() OVER (
        PARTITION BY window_start, genre ORDER BY count DESC, content_id)::INT AS rank,
    content_id, title, count
FROM counts
QUALIFY rank <= 3
