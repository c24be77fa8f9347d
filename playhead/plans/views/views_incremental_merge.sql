-- uses: history_plays
SELECT content_id, count(*) AS count,
    min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
FROM history_plays
GROUP BY ALL
