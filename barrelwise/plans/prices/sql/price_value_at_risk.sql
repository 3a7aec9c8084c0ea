-- uses: price_closes, rate_closes
WITH losses AS (
    SELECT
        symbol,
        1 - price * midrate / lag(price * midrate) OVER (PARTITION BY symbol ORDER BY prices.day)
            AS loss
    FROM price_closes AS prices
    ASOF JOIN (FROM rate_closes WHERE curr = 'DLR') AS rates ON prices.day >= rates.day
), tails AS (
    SELECT
        symbol, count(*) AS observations,
        list(loss ORDER BY loss DESC)[1:(count(*) + 19) // 20] AS tail
    FROM losses
    WHERE loss IS NOT NULL
    GROUP BY symbol
)
SELECT symbol, observations, tail[-1] AS value_at_risk, list_avg(tail) AS expected_shortfall
FROM tails
