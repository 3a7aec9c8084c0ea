-- uses: typed_volume_rows
WITH days AS (
    SELECT DISTINCT province, city, lifted_at::DATE AS day
    FROM typed_volume_rows
    WHERE province IS NOT NULL AND city IS NOT NULL AND lifted_at IS NOT NULL
), followed AS (
    SELECT *, lead(day) OVER (PARTITION BY province, city ORDER BY day) AS next_day FROM days
)
SELECT
    province, city, day + 1 AS gap_start, next_day - 1 AS gap_end,
    (next_day - day - 1)::INTEGER AS silent_days
FROM followed
WHERE silent_days >= 7
