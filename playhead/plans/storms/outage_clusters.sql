-- uses: buffering_minutes
WITH RECURSIVE alerts AS (
    SELECT *, row_number() OVER (ORDER BY minute, content_id, region) AS id
    FROM buffering_minutes
    WHERE events >= 30
), links AS (
    SELECT a.id AS here, b.id AS there
    FROM alerts a JOIN alerts b
        ON b.minute BETWEEN a.minute - INTERVAL 1 MINUTE AND a.minute + INTERVAL 1 MINUTE
    WHERE a.region = b.region OR a.content_id = b.content_id
), reached(id, other) AS (
    SELECT id, id FROM alerts
    UNION
    SELECT id, there FROM reached JOIN links ON other = here
), outages AS (
    SELECT id, min(other) AS root, count(*) AS outage_alerts FROM reached GROUP BY ALL
)
SELECT a.content_id, a.region, a.minute AS window_start, r.minute AS outage_start,
    r.content_id AS root_content_id, r.region AS root_region, outage_alerts
FROM outages o JOIN alerts a ON a.id = o.id JOIN alerts r ON r.id = o.root
