-- uses: valid_quotes, valid_ticks
WITH prices AS (
    SELECT symbol, ts::DATE AS day, last(price ORDER BY ts, price) AS price
    FROM valid_ticks
    WHERE symbol IS NOT NULL AND price > 0
    GROUP BY ALL
), rates AS (
    SELECT captured_at::DATE AS day, last(mid_rate ORDER BY captured_at, mid_rate) AS midrate
    FROM valid_quotes
    WHERE currency = 'DLR' AND mid_rate > 0
    GROUP BY ALL
)
SELECT *, price * midrate AS local_price FROM prices LEFT JOIN rates USING (day)
