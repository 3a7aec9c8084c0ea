-- uses: decoded_messages
SELECT
    appended_at::DATE AS day, shape,
    CASE
        WHEN shape = 'corrupt' THEN 'no_object'
        WHEN shape = 'unknown' THEN 'unknown_fields'
        WHEN shape = 'policy' THEN NULL
        WHEN ts IS NULL THEN 'bad_time'
        WHEN value IS NULL THEN 'bad_number'
        WHEN shape = 'fx' AND coalesce(currency, '') = '' THEN 'no_currency'
    END AS reason,
    count(*) AS messages, min(partition_id) AS partition_id,
    first(msg_offset ORDER BY partition_id, msg_offset) AS msg_offset
FROM decoded_messages
WHERE reason IS NOT NULL
GROUP BY day, shape, reason
