-- uses: readable_volumes, volume_file_records
WITH both_sides AS (
    SELECT day, province, volume, false AS is_new FROM readable_volumes
    UNION ALL
    SELECT ts::DATE, province, exact_volume, true
    FROM volume_file_records
    WHERE ts IS NOT NULL AND exact_volume IS NOT NULL
)
SELECT
    day, province, count(*) AS reports, sum(volume)::DECIMAL(28, 5) AS total_volume,
    count(*) FILTER (is_new) AS new_reports
FROM both_sides
GROUP BY ALL
