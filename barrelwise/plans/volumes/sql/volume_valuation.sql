-- uses: readable_volumes, price_closes, rate_closes
WITH totals AS (
    SELECT day, province, sum(volume)::DECIMAL(28, 5) AS total_volume
    FROM readable_volumes
    GROUP BY ALL
)
SELECT
    totals.*, price, midrate, total_volume * price AS value_dlr, value_dlr * midrate AS value_local
FROM totals
ASOF LEFT JOIN (FROM price_closes WHERE symbol = 'CRUDE') AS prices ON totals.day >= prices.day
ASOF LEFT JOIN (FROM rate_closes WHERE curr = 'DLR') AS rates ON totals.day >= rates.day
