-- uses: log_plays
SELECT request_id, r.content_id, r.requested_ts AT TIME ZONE 'UTC' AS requested_ts,
    count(p.seq) AS count
FROM view_requests r
LEFT JOIN log_plays p
    ON p.content_id = r.content_id AND p.record_ts <= r.requested_ts AT TIME ZONE 'UTC'
GROUP BY ALL
