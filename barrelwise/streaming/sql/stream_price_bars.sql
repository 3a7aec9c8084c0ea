-- uses: valid_ticks
SELECT
    symbol, time_bucket(INTERVAL 30 MINUTE, ts) AS window_start,
    first(price ORDER BY ts, price) AS open_price, max(price) AS high_price,
    min(price) AS low_price, last(price ORDER BY ts, price) AS close_price, count(*) AS ticks
FROM valid_ticks
WHERE symbol IS NOT NULL AND price > 0
GROUP BY ALL
