-- The buffering minutes of the last week, and whether a logged storm touches them.
-- uses: buffering_minutes, logged_storm_minutes, holdout
SELECT content_id, region, minute AS window_start, events AS buffering_count,
    count(incident_id) > 0 AS label
FROM buffering_minutes LEFT JOIN logged_storm_minutes USING (content_id, region, minute, events)
WHERE minute >= (SELECT cutoff FROM holdout)
GROUP BY ALL
