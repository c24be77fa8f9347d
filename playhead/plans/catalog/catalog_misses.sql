-- uses: history_plays, catalog_changes, listed_items
SELECT content_id,
    CASE
        WHEN content_id IN (SELECT content_id FROM catalog_changes) THEN 'deleted'
        WHEN content_id IN (SELECT record_key FROM catalog_records) THEN 'unreadable'
        ELSE 'never_listed'
    END AS status,
    count(*) AS plays, count(DISTINCT user_id) AS viewers, max(event_ts) AS last_played_ts
FROM history_plays ANTI JOIN listed_items USING (content_id)
GROUP BY content_id
