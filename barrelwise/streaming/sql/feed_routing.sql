-- uses: decoded_messages
SELECT
    partition_id, msg_offset, shape, encoded_twice,
    CASE
        WHEN shape = 'policy' THEN 'policy'
        WHEN ts IS NULL OR value IS NULL THEN 'rejects'
        WHEN shape = 'tick' THEN 'ticks'
        WHEN currency <> '' THEN 'quotes'
        ELSE 'rejects'
    END AS route
FROM decoded_messages
