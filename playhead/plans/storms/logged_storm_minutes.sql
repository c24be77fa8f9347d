-- Each logged storm with each buffering minute that it touches, or with nulls if there is none.
-- uses: buffering_minutes
SELECT incident_id, m.*
FROM incident_log i LEFT JOIN buffering_minutes m
    ON m.content_id = i.content_id AND m.region = i.region
    AND started_ts AT TIME ZONE 'UTC' < minute + INTERVAL 1 MINUTE
    AND coalesce(ended_ts, started_ts) AT TIME ZONE 'UTC' >= minute
WHERE incident_kind = 'buffering_storm'
