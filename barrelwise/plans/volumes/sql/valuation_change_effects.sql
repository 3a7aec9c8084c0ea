-- uses: readable_volumes, usable_ticks, usable_rates
WITH volumes AS (
    SELECT province, month_start, sum(volume) AS v FROM readable_volumes GROUP BY ALL
), prices AS (
    SELECT date_trunc('month', ts)::DATE AS month_start, avg(price) AS p
    FROM (SELECT DISTINCT * FROM usable_ticks WHERE symbol = 'CRUDE')
    GROUP BY ALL
), rates AS (
    SELECT date_trunc('month', ts)::DATE AS month_start, avg(midrate) AS r
    FROM (SELECT DISTINCT * FROM usable_rates WHERE curr = 'DLR')
    GROUP BY ALL
), factors AS (
    SELECT * FROM volumes JOIN prices USING (month_start) JOIN rates USING (month_start)
)
SELECT
    this.province, this.month_start, this.v * this.p * this.r AS value_local,
    (this.v - earlier.v) * earlier.p * earlier.r AS volume_effect,
    this.v * (this.p - earlier.p) * earlier.r AS price_effect,
    this.v * this.p * (this.r - earlier.r) AS currency_effect
FROM factors AS this
JOIN factors AS earlier
    ON earlier.month_start + INTERVAL 1 MONTH = this.month_start
    AND earlier.province IS NOT DISTINCT FROM this.province
