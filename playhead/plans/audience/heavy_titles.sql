-- The titles with at least one percent of a region's heartbeats.
SELECT region, content_id, count(*) AS heartbeats,
    (sum(heartbeats) OVER (PARTITION BY region))::BIGINT AS region_total
FROM playback_events
WHERE event_type = 'HEARTBEAT'
GROUP BY region, content_id
QUALIFY 100 * heartbeats >= region_total
