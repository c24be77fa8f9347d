-- uses: history_plays
WITH members AS (
    SELECT user_id, min(event_ts)::DATE AS cohort_day,
        count(*) OVER (PARTITION BY cohort_day) AS cohort_size
    FROM history_plays
    GROUP BY user_id
)
SELECT cohort_day, (event_ts::DATE - cohort_day)::INT AS days_since, cohort_size,
    count(DISTINCT user_id) AS active_users, active_users / cohort_size AS retention
FROM history_plays JOIN members USING (user_id)
GROUP BY 1, 2, 3
