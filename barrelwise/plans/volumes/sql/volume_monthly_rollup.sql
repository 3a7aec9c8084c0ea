-- uses: readable_volumes
WITH figures AS (
    SELECT
        month_start,
        CASE grouping(province, city) WHEN 0 THEN 'city' WHEN 1 THEN 'province' ELSE 'total' END
            AS grain,
        province, city, count(*) AS reports, sum(volume)::DECIMAL(28, 5) AS total_volume,
        max(volume) AS max_volume
    FROM readable_volumes
    GROUP BY month_start, ROLLUP (province, city)
)
SELECT this.*, (this.total_volume - earlier.total_volume)::DECIMAL(29, 5) AS total_change
FROM figures AS this
LEFT JOIN figures AS earlier
    ON earlier.month_start + INTERVAL 1 MONTH = this.month_start AND earlier.grain = this.grain
    AND earlier.province IS NOT DISTINCT FROM this.province
    AND earlier.city IS NOT DISTINCT FROM this.city
