-- uses: price_closes
WITH moves AS (
    SELECT
        symbol, day, price AS close_price,
        ln(price / lag(price) OVER (PARTITION BY symbol ORDER BY day)) AS log_return
    FROM price_closes
)
SELECT *, if(count(*) OVER recent = 20, stddev_samp(log_return) OVER recent, NULL) AS volatility
FROM moves
WHERE log_return IS NOT NULL
WINDOW recent AS (PARTITION BY symbol ORDER BY day ROWS 19 PRECEDING)
