-- Messages as they are sent: control characters are escaped with upper-case hex digits.
-- uses: app_messages
SELECT topic, key,
    array_to_string([
        if(piece[:2] = '\u', '\u' || upper(piece[3:]), piece)
        FOR piece IN regexp_extract_all(value::VARCHAR, '\\u....|\\.|[^\\]+')
    ], '') AS value
FROM app_messages
