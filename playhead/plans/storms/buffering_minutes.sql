-- The history's bufferings per content, region and minute, and when the thirtieth arrived.
-- uses: history_bufferings
SELECT content_id, region, minute, count(*) AS events,
    list(record_ts ORDER BY record_ts)[30] AS fired_ts
FROM history_bufferings
GROUP BY ALL
