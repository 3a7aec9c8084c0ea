-- uses: volume_file_records
WITH versions AS (
    SELECT
        file_name, count(*) AS deliveries,
        first(file_id ORDER BY arrived_at, file_id) AS first_file_id,
        last(file_id ORDER BY arrived_at, file_id) AS last_file_id
    FROM volume_files
    GROUP BY file_name
    HAVING count(*) > 1
), earliest AS (
    SELECT file_name, ts, exact_volume, province, city
    FROM volume_file_records
    WHERE file_id IN (SELECT first_file_id FROM versions)
), latest AS (
    SELECT file_name, ts, exact_volume, province, city
    FROM volume_file_records
    WHERE file_id IN (SELECT last_file_id FROM versions)
), changes AS (
    SELECT *, 1 AS sign FROM (FROM latest EXCEPT ALL FROM earliest)
    UNION ALL
    SELECT *, -1 FROM (FROM earliest EXCEPT ALL FROM latest)
)
SELECT
    versions.*, count(*) FILTER (sign = 1) AS added, count(*) FILTER (sign = -1) AS removed,
    coalesce(sum(sign * exact_volume::DECIMAL(28, 5)), 0)::DECIMAL(28, 5) AS volume_change
FROM versions LEFT JOIN changes USING (file_name)
GROUP BY ALL
