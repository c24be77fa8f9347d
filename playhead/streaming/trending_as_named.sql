-- uses: history_play_windows, catalog_changes
WITH counts AS (
    SELECT content_id, window_start, window_end, count(*) AS count, max(record_ts) AS last_ts
    FROM history_play_windows
    WHERE on_time
    GROUP BY ALL
), settled AS (
    SELECT * FROM catalog_changes
    QUALIFY row_number() OVER (PARTITION BY content_id, record_ts ORDER BY seq DESC) = 1
)
SELECT n.content_id, if(listed, title, 'titre inconnu') AS title,
    if(listed, genre, 'genre inconnu') AS genre, window_start, window_end, count
FROM counts n ASOF LEFT JOIN settled c ON n.content_id = c.content_id AND last_ts >= c.record_ts
