-- uses: message_texts
SELECT partition_id, msg_offset, replace(value_text, '"', '') AS bare_text FROM message_texts
