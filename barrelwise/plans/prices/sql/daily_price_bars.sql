-- uses: usable_ticks
WITH bars AS (
    SELECT
        symbol, ts::DATE AS day, first(price ORDER BY ts, price) AS open_price,
        max(price) AS high_price, min(price) AS low_price,
        last(price ORDER BY ts, price) AS close_price, count(*) AS ticks
    FROM usable_ticks
    GROUP BY ALL
)
SELECT *, close_price / lag(close_price) OVER (PARTITION BY symbol ORDER BY day) - 1 AS daily_return
FROM bars
