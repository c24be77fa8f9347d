-- uses: buffering_minutes, logged_storm_minutes
SELECT *, true_alerts / nullif(alerts, 0) AS precision, detected / nullif(incidents, 0) AS recall
FROM (
    SELECT threshold::INT AS threshold,
        (SELECT count(*) FROM buffering_minutes WHERE events >= threshold) AS alerts,
        (SELECT count(DISTINCT (content_id, region, minute)) FROM logged_storm_minutes
            WHERE events >= threshold) AS true_alerts,
        (SELECT count(DISTINCT incident_id) FROM logged_storm_minutes) AS incidents,
        (SELECT count(DISTINCT incident_id) FROM logged_storm_minutes
            WHERE events >= threshold) AS detected
    FROM range(5, 61, 5) AS thresholds(threshold)
)
