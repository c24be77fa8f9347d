-- uses: history_plays
SELECT from_content_id, content_id AS to_content_id, count(*) AS transitions,
    count(DISTINCT user_id) AS users,
    transitions / sum(transitions) OVER (PARTITION BY from_content_id) AS share
FROM (
    SELECT *,
        lag(content_id) OVER (PARTITION BY user_id ORDER BY event_ts, event_id) AS from_content_id
    FROM history_plays
)
WHERE from_content_id <> content_id
GROUP BY 1, 2
