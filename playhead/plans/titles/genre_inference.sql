-- uses: history_plays, next_title_transitions, listed_items
WITH RECURSIVE links(here, there, weight) AS (
    SELECT from_content_id, to_content_id, transitions FROM next_title_transitions
    UNION ALL
    SELECT to_content_id, from_content_id, transitions FROM next_title_transitions
), labels(content_id, genre, round_no) USING KEY (content_id) AS (
    SELECT content_id, genre, 0 FROM listed_items WHERE genre IS NOT NULL
    UNION ALL
    SELECT there, genre, round_no + 1
    FROM labels JOIN links ON content_id = here
    WHERE there NOT IN (SELECT content_id FROM recurring.labels)
    GROUP BY there, genre, round_no
    QUALIFY row_number() OVER (PARTITION BY there ORDER BY sum(weight) DESC, genre) = 1
)
SELECT DISTINCT content_id, genre, round_no
FROM history_plays LEFT JOIN labels USING (content_id)
WHERE round_no IS DISTINCT FROM 0
