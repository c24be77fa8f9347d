-- uses: event_history
SELECT user_id, content_id, position_seconds, event_type, device, event_ts
FROM event_history
QUALIFY row_number() OVER (
    PARTITION BY user_id, content_id ORDER BY event_ts DESC, event_id DESC, seq DESC) = 1
