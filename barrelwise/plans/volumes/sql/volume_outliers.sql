-- uses: readable_volumes
WITH medians AS (
    SELECT province, city, list(volume ORDER BY volume)[(count(*) + 1) // 2] AS median_volume
    FROM readable_volumes
    GROUP BY ALL
), deviations AS (
    SELECT *, abs(volume - median_volume) AS deviation
    FROM readable_volumes JOIN medians USING (province, city)
), norms AS (
    SELECT
        province, city,
        list(deviation ORDER BY deviation)[(count(*) + 1) // 2]::DECIMAL(19, 5) AS median_deviation
    FROM deviations
    GROUP BY ALL
)
SELECT province, city, ts, volume, median_volume, median_deviation
FROM deviations JOIN norms USING (province, city)
WHERE deviation > 10 * median_deviation
