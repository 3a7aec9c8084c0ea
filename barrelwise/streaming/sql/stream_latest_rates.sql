-- uses: valid_quotes, valid_ticks
WITH observed(kind, name, ts, value, appended_at, partition_id, msg_offset) AS (
    SELECT 'fx', * FROM valid_quotes
    UNION ALL
    SELECT 'tick', * FROM valid_ticks WHERE symbol IS NOT NULL
)
SELECT DISTINCT ON (kind, name) * EXCLUDE (appended_at)
FROM observed
ORDER BY ts DESC, appended_at DESC, partition_id DESC, msg_offset DESC
