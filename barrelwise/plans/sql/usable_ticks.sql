SELECT symbol, timezone('UTC', ts) AS ts, price
FROM price_ticks
WHERE symbol IS NOT NULL AND ts IS NOT NULL AND isfinite(price) AND price > 0
