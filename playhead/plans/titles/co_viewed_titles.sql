-- uses: history_plays
WITH audiences AS (
    SELECT content_id, user_id, count(*) OVER (PARTITION BY content_id) AS size
    FROM history_plays
    GROUP BY content_id, user_id
), pairs AS (
    SELECT a.content_id, b.content_id AS other_content_id, count(*) AS shared_viewers,
        count(*) / (a.size + b.size - count(*)) AS similarity
    FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.content_id <> b.content_id
    GROUP BY a.content_id, b.content_id, a.size, b.size
    HAVING count(*) >= 3
)
SELECT content_id, other_content_id, row_number() OVER w::INT AS rank, shared_viewers, similarity
FROM pairs
WINDOW w AS (PARTITION BY content_id ORDER BY similarity DESC, other_content_id)
QUALIFY rank <= 10
