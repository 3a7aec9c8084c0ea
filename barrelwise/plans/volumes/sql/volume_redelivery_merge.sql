-- uses: volume_file_records
SELECT file_name, line_no, file_id, ts, exact_volume AS volume, province, city
FROM volume_file_records
WHERE file_id IN (
    SELECT last(file_id ORDER BY arrived_at, file_id) FROM volume_files GROUP BY file_name
)
