WITH entries AS (
    SELECT timezone('UTC', ts) AS ts, curr, count(*) AS copies, count(DISTINCT midrate) AS rates
    FROM midrates
    WHERE curr IS NOT NULL AND ts IS NOT NULL AND isfinite(midrate)
    GROUP BY ALL
), snapshots AS (
    SELECT
        ts, sum(copies)::BIGINT AS stored_rows, count(*) AS currencies,
        count(*) FILTER (rates > 1) AS conflicts, list(curr) AS codes,
        lag(list(curr), 1, []) OVER (ORDER BY ts) AS earlier
    FROM entries
    GROUP BY ts
)
SELECT
    * EXCLUDE (codes, earlier),
    list_sort([code FOR code IN earlier IF NOT list_contains(codes, code)]) AS missing
FROM snapshots
