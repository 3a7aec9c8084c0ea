-- uses: readable_volumes
WITH cities AS (
    SELECT month_start, province, city, sum(volume)::DECIMAL(28, 5) AS total_volume
    FROM readable_volumes
    WHERE province IS NOT NULL AND city IS NOT NULL AND volume > 0
    GROUP BY ALL
)
SELECT
    month_start, province,
    (row_number() OVER (rivals ORDER BY total_volume DESC, city))::INTEGER AS city_rank,
    city, total_volume, total_volume::DOUBLE / (sum(total_volume) OVER rivals)::DOUBLE AS share
FROM cities
WINDOW rivals AS (PARTITION BY month_start, province)
QUALIFY city_rank <= 3
