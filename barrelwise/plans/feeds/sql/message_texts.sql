SELECT
    partition_id, msg_offset,
    try(decode(msg_key)) AS key_text, try(decode(msg_value)) AS value_text
FROM feed_messages
