-- uses: judged_readings
WITH counted AS (
    SELECT
        *, date_trunc('month', ts)::DATE AS month_start,
        count(*) FILTER (breach) OVER (PARTITION BY city, month_start, kri_id) AS own_breaches
    FROM judged_readings
)
SELECT
    city, month_start, count(*) AS readings, count(*) FILTER (breach) AS breaches,
    breaches / readings AS breach_rate, count(DISTINCT kri_id) AS indicators,
    count(DISTINCT kri_id) FILTER (breach) AS breached_indicators,
    first(kri_id ORDER BY own_breaches DESC, kri_id) FILTER (breach) AS worst_kri_id
FROM counted
GROUP BY city, month_start
