-- uses: volume_file_records
WITH windowed AS (
    SELECT ts::DATE - unnest(range(7))::INTEGER AS window_start, province, exact_volume
    FROM volume_file_records
    WHERE ts IS NOT NULL AND exact_volume IS NOT NULL
)
SELECT
    window_start, province, count(*) AS reports, sum(exact_volume)::DECIMAL(28, 5) AS total_volume
FROM windowed
GROUP BY ALL
