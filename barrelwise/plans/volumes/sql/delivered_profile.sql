-- uses: volume_file_records
SELECT
    count(*) AS row_count, 4 AS column_count,
    'ts string, volume string, province string, city string' AS table_schema
FROM volume_file_records
