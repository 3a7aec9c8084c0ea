-- uses: usable_ticks
SELECT symbol, ts::DATE AS day, last(price ORDER BY ts, price) AS price
FROM usable_ticks
GROUP BY ALL
