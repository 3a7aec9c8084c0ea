WITH counted(column_name, ordinal, data_type, row_count, filled, distinct_count) AS (
    SELECT 'ts', 1, 'string', count(*), count(ts), count(DISTINCT ts) FROM volume_rows
    UNION ALL
    SELECT 'volume', 2, 'string', count(*), count(volume), count(DISTINCT volume) FROM volume_rows
    UNION ALL
    SELECT 'province', 3, 'string', count(*), count(province), count(DISTINCT province)
    FROM volume_rows
    UNION ALL
    SELECT 'city', 4, 'string', count(*), count(city), count(DISTINCT city) FROM volume_rows
    UNION ALL
    SELECT 'loaded_at', 5, 'timestamp', count(*), count(loaded_at), count(DISTINCT loaded_at)
    FROM volume_rows
)
SELECT
    column_name, ordinal, data_type, row_count, 5 AS column_count,
    row_count - filled AS null_count, distinct_count
FROM counted
