-- uses: decoded_messages
SELECT symbol, ts, value AS price, appended_at, partition_id, msg_offset
FROM decoded_messages
WHERE shape = 'tick' AND ts IS NOT NULL AND value IS NOT NULL
