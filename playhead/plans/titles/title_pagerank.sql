-- uses: history_plays, next_title_transitions
WITH RECURSIVE titles AS (
    SELECT content_id, count(*) OVER () AS n FROM history_plays GROUP BY content_id
), links AS (
    SELECT from_content_id, to_content_id, share FROM next_title_transitions
    UNION ALL
    SELECT content_id, content_id, 0 FROM titles
    UNION ALL
    SELECT a.content_id, b.content_id, 1 / a.n
    FROM titles a, titles b
    WHERE a.content_id NOT IN (SELECT from_content_id FROM next_title_transitions)
), scores(content_id, n, step, score) AS (
    SELECT content_id, n, 0, 1 / n FROM titles
    UNION ALL
    SELECT to_content_id, n, step + 1, 0.15 / n + 0.85 * sum(share * score)
    FROM scores JOIN links ON content_id = from_content_id
    WHERE step < 20
    GROUP BY to_content_id, n, step
)
SELECT content_id, score FROM scores WHERE step = 20
