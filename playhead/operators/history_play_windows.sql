-- Each of the history's plays in each of its ten windows, and whether it came within grace.
-- uses: history_plays
SELECT content_id, record_ts, minute - to_minutes(back) AS window_start,
    window_start + INTERVAL 10 MINUTE AS window_end,
    record_ts < window_end + INTERVAL 180 MINUTE AS on_time
FROM history_plays, range(10) AS steps(back)
