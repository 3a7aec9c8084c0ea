-- uses: usable_ticks, usable_rates
WITH rates AS (
    SELECT ts AS rate_ts, max(midrate) AS midrate FROM usable_rates WHERE curr = 'DLR' GROUP BY ALL
)
SELECT *, price * midrate AS local_price FROM usable_ticks ASOF LEFT JOIN rates ON ts >= rate_ts
