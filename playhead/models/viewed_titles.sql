-- The titles that each viewer played, in the `past` or else in the last week.
-- uses: history_plays, holdout
SELECT DISTINCT user_id, content_id, event_ts < (SELECT cutoff FROM holdout) AS past
FROM history_plays
