-- uses: decoded_messages
SELECT * EXCLUDE (appended_at) FROM decoded_messages
