-- uses: usable_ticks
WITH falls AS (
    SELECT
        *, max(price) OVER (PARTITION BY symbol ORDER BY ts, price) AS peak_price,
        1 - price / peak_price AS drawdown
    FROM usable_ticks
), troughs AS (
    SELECT DISTINCT ON (symbol) * FROM falls ORDER BY drawdown DESC, ts, price
)
SELECT
    symbol, drawdown AS max_drawdown, min(tick.ts) FILTER (tick.price = peak_price) AS peak_ts,
    peak_price, troughs.ts AS trough_ts, troughs.price AS trough_price,
    min(tick.ts) FILTER (drawdown > 0 AND tick.ts >= troughs.ts AND tick.price >= peak_price)
        AS recovered_at
FROM troughs JOIN usable_ticks AS tick USING (symbol)
GROUP BY ALL
