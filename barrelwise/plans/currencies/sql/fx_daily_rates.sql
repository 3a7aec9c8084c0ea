-- uses: rate_closes
WITH grid AS (
    SELECT curr, DATE '2023-01-01' + unnest(range(365))::INTEGER AS day
    FROM (SELECT DISTINCT curr FROM rate_closes)
)
SELECT
    grid.*, midrate, rate_ts, (grid.day - rates.day)::INTEGER AS age_days,
    if(grid.day = rates.day, captures, 0) AS captures
FROM grid ASOF LEFT JOIN rate_closes AS rates ON grid.curr = rates.curr AND grid.day >= rates.day
