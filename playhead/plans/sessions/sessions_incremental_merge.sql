-- uses: history_sessions
SELECT * EXCLUDE (device, contents) FROM history_sessions
