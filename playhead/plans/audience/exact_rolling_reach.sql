-- uses: history_plays
WITH days AS (
    SELECT content_id, event_ts::DATE AS day, count(*) AS plays FROM history_plays GROUP BY ALL
)
SELECT content_id, day, plays, count(DISTINCT user_id) AS viewers_7d
FROM days JOIN history_plays USING (content_id)
WHERE event_ts::DATE BETWEEN day - 6 AND day
GROUP BY ALL
