-- uses: price_closes
WITH pairs AS (
    SELECT
        grade.symbol, ln(grade.price / lag(grade.price) OVER series) AS y,
        ln(crude.price / lag(crude.price) OVER series) AS x
    FROM price_closes AS grade JOIN price_closes AS crude USING (day)
    WHERE grade.symbol <> 'CRUDE' AND crude.symbol = 'CRUDE'
    WINDOW series AS (PARTITION BY grade.symbol ORDER BY day)
)
SELECT
    symbol, count(x) AS observations, regr_slope(y, x) AS hedge_ratio,
    regr_intercept(y, x) AS intercept, if(min(y) < max(y), regr_r2(y, x), NULL) AS r_squared
FROM pairs
GROUP BY symbol
HAVING count(x) >= 3 AND min(x) < max(x)
