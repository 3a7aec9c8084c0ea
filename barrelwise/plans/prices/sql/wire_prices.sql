SELECT
    symbol, timezone('UTC', ts) AS ts, price,
    regexp_replace(price::VARCHAR::DECIMAL(38, 20)::DECIMAL(38, 2)::VARCHAR, '0$', '') AS price_text
FROM price_ticks
WHERE ts IS NOT NULL AND isfinite(price) AND price > 0
