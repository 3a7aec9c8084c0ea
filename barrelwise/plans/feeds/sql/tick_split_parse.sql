WITH tokens AS (
    SELECT
        partition_id, msg_offset, replace(try(decode(msg_value)), '"', '') AS bare,
        string_split(string_split(bare, ',')[1], ':')[2] AS time_token,
        trim(replace(string_split(string_split(bare, ', ')[2], ':')[2], '}', ''), ' ')
            AS price_token,
        trim(time_token, ' ') AS hour_text
    FROM feed_messages
)
SELECT
    partition_id, msg_offset, time_token, price_token,
    CASE WHEN regexp_full_match(hour_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]))?')
        AND hour_text >= '0001' THEN try_strptime(hour_text, ['%Y-%m-%d %H', '%Y-%m-%d']) END AS ts
FROM tokens
