-- uses: history_arrivals, listed_items
WITH furthest AS (
    SELECT content_id, user_id, duration_seconds, max(position_seconds)::BIGINT AS reach
    FROM history_arrivals JOIN listed_items USING (content_id)
    WHERE first_of_id AND duration_seconds > 0
    GROUP BY ALL
)
SELECT content_id, mark::INT AS "percent", count(*) AS viewers,
    count(*) FILTER (100 * reach >= mark * duration_seconds) AS reached, reached / viewers AS share
FROM furthest, range(10, 101, 10) AS marks(mark)
GROUP BY content_id, mark
