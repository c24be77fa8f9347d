-- uses: sessions_within_grace
SELECT 'grp00.sessions' AS topic, user_id || '|' || epoch_us(session_end) AS key,
    json_object(
        'userId', user_id,
        'sessionStart', strftime(session_start, '%Y-%m-%dT%H:%M:%S.%fZ'),
        'sessionEnd', strftime(session_end, '%Y-%m-%dT%H:%M:%S.%fZ'),
        'durationMs', duration_ms, 'eventCount', event_count, 'lastContentId', last_content_id
    ) AS value
FROM sessions_within_grace
