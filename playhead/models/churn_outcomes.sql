-- The viewers seen before the last week, and whether they stayed away during it.
-- uses: history_arrivals, holdout
SELECT user_id, max(event_ts) FILTER (past) AS last_seen_ts, bool_and(past) AS churned
FROM (SELECT *, event_ts < (SELECT cutoff FROM holdout) AS past FROM history_arrivals)
WHERE first_of_id
GROUP BY user_id
HAVING bool_or(past)
