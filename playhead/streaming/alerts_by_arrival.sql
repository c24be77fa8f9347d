-- uses: buffering_alert_updates
SELECT content_id, region, window_start, window_end, max(buffering_count) AS buffering_count
FROM buffering_alert_updates
GROUP BY ALL
