SELECT
    partition_id, lag(msg_offset) OVER log + 1 AS first_missing, msg_offset - 1 AS last_missing,
    msg_offset - first_missing AS missing, timezone('UTC', lag(appended_at) OVER log) AS before_at,
    timezone('UTC', appended_at) AS after_at
FROM feed_messages
WINDOW log AS (PARTITION BY partition_id ORDER BY msg_offset)
QUALIFY missing > 0
