-- uses: rate_closes
WITH moves AS (
    SELECT curr, day, ln(midrate / lag(midrate) OVER (PARTITION BY curr ORDER BY day)) AS change
    FROM rate_closes
    QUALIFY change IS NOT NULL
)
SELECT
    a.curr AS curr_a, b.curr AS curr_b, count(*) AS shared_days,
    CASE WHEN min(a.change) < max(a.change) AND min(b.change) < max(b.change)
        THEN corr(a.change, b.change) END AS correlation
FROM moves AS a JOIN moves AS b ON a.day = b.day AND a.curr < b.curr
GROUP BY ALL
HAVING count(*) >= 3
