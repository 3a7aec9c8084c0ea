-- uses: usable_ticks
SELECT
    *, lag(ts) OVER series AS previous_ts, lag(price) OVER series AS previous_price,
    price / previous_price AS ratio
FROM (SELECT DISTINCT * FROM usable_ticks)
WINDOW series AS (PARTITION BY symbol ORDER BY ts, price)
QUALIFY price >= 1.05::DOUBLE * previous_price OR price <= 0.95::DOUBLE * previous_price
