-- uses: volume_file_records
SELECT
    file_id, line_no,
    CASE
        WHEN raw_line = 'timestamp,Volume,Province,City' THEN 'header'
        WHEN field_count <> 4 THEN 'field_count'
        WHEN ts IS NULL THEN 'bad_time'
        WHEN exact_volume IS NULL THEN 'bad_volume'
        WHEN province IS NULL OR city IS NULL THEN 'no_place'
    END AS reason,
    raw_line
FROM volume_file_records
WHERE reason IS NOT NULL
