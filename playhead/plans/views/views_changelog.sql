-- uses: history_plays
SELECT event_id, content_id, record_ts,
    row_number() OVER (PARTITION BY content_id ORDER BY record_ts, seq) AS count
FROM history_plays
