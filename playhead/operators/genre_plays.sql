-- The user and genre of each of the history's plays whose content has a genre.
-- uses: history_plays, listed_items
SELECT user_id, genre
FROM history_plays JOIN listed_items USING (content_id)
WHERE genre IS NOT NULL
