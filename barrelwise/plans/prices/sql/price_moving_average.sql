-- uses: usable_ticks
SELECT DISTINCT ON (symbol, ts)
    symbol, ts, count(*) OVER recent AS ticks, avg(price) OVER recent AS mean_price,
    min(price) OVER recent AS low_price, max(price) OVER recent AS high_price
FROM (SELECT DISTINCT * FROM usable_ticks)
WINDOW recent AS (
    PARTITION BY symbol ORDER BY epoch_us(ts) RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW
)
