-- uses: trending_windows
SELECT window_start, window_end, genre,
    row_number() OVER (
        PARTITION BY window_start, genre ORDER BY count DESC, content_id)::INT AS rank,
    content_id, title, count
FROM trending_windows
QUALIFY rank <= 3
