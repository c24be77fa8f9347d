-- uses: log_plays
SELECT content_id, count(*) AS count FROM log_plays GROUP BY ALL
