-- uses: wire_prices
SELECT
    symbol, strftime(ts, '%Y-%m-%d %H:%M:%S') AS time_text, price_text,
    json_object('timestamp', time_text, 'price', price_text)::VARCHAR AS message
FROM wire_prices
