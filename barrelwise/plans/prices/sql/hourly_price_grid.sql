-- uses: usable_ticks
WITH grid AS (
    SELECT
        symbol,
        unnest(range(TIMESTAMP '2023-01-01', TIMESTAMP '2024-01-01', INTERVAL 1 HOUR)) AS hour_start
    FROM (SELECT DISTINCT symbol FROM usable_ticks)
), traded AS (
    SELECT
        symbol, date_trunc('hour', ts) AS hour_start, count(*) AS ticks,
        last(price ORDER BY ts, price) AS price, max(ts) AS price_ts
    FROM usable_ticks
    GROUP BY ALL
)
SELECT grid.*, if(traded.hour_start = grid.hour_start, ticks, 0) AS ticks, price, price_ts
FROM grid
ASOF LEFT JOIN traded ON grid.symbol = traded.symbol AND grid.hour_start >= traded.hour_start
