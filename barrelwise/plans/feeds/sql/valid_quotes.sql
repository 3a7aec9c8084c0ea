-- uses: decoded_messages
SELECT currency, ts AS captured_at, value AS mid_rate, appended_at, partition_id, msg_offset
FROM decoded_messages
WHERE shape = 'fx' AND ts IS NOT NULL AND value IS NOT NULL AND currency <> ''
