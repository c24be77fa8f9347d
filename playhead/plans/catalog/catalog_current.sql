-- uses: listed_items
SELECT * EXCLUDE (listed, updated_ts) FROM listed_items
