-- uses: listed_items
SELECT * EXCLUDE (listed) FROM listed_items
