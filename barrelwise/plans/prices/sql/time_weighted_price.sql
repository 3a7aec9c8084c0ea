-- uses: usable_ticks
WITH prices AS (
    SELECT symbol, ts, date_trunc('month', ts)::DATE AS month_start, max(price) AS price
    FROM usable_ticks
    GROUP BY ALL
), holds AS (
    SELECT *, epoch_us(
        least(lead(ts) OVER (PARTITION BY symbol ORDER BY ts), month_start + INTERVAL 1 MONTH)
    ) - epoch_us(ts) AS held
    FROM prices
)
SELECT
    symbol, month_start, sum(price * held) / sum(held) AS weighted_price,
    sum(held) / 1e6 AS covered_seconds, max(held) / 1e6 AS longest_hold_seconds
FROM holds
GROUP BY ALL
