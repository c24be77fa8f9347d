-- uses: buffering_minutes, history_bufferings
WITH alerts AS (
    SELECT *,
        minute - to_minutes(
            row_number() OVER (PARTITION BY content_id, region ORDER BY minute)) AS run
    FROM buffering_minutes
    WHERE events >= 30
)
SELECT content_id, region, min(minute) AS episode_start,
    max(minute) + INTERVAL 1 MINUTE AS episode_end, count(*) AS buffering_count,
    max(events) AS peak_count, count(DISTINCT user_id) AS affected_users
FROM alerts JOIN history_bufferings USING (content_id, region, minute)
GROUP BY content_id, region, run
