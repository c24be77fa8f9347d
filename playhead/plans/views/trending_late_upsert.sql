-- uses: history_play_windows
SELECT content_id, window_start, window_end, count(*) AS count,
    count(*) FILTER (NOT on_time) AS late_count,
    CASE
        WHEN bool_and(on_time) THEN 'unchanged'
        WHEN bool_or(on_time) THEN 'updated'
        ELSE 'inserted'
    END AS change
FROM history_play_windows
GROUP BY ALL
