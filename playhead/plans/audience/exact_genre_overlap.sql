-- uses: genre_plays
WITH audiences AS (SELECT genre, list(DISTINCT user_id) AS users FROM genre_plays GROUP BY ALL)
SELECT a.genre AS genre_a, b.genre AS genre_b, list_unique(a.users || b.users) AS either_viewers,
    len(list_intersect(a.users, b.users)) AS shared_viewers
FROM audiences a JOIN audiences b ON a.genre < b.genre
