-- uses: topic_replay
WITH ends AS (
    SELECT partition_id, max(msg_offset) AS passed
    FROM feed_messages
    WHERE appended_at < '2024-01-01 00:00:00+00'
    GROUP BY partition_id
)
SELECT topic_replay.*
FROM topic_replay LEFT JOIN ends USING (partition_id)
WHERE passed IS NULL OR msg_offset > passed
