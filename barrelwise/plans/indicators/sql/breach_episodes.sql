-- uses: judged_readings
WITH marked AS (
    SELECT
        *, breach AND NOT lag(breach, 1, false) OVER series AS begins,
        lead(ts) OVER series AS next_ts
    FROM judged_readings
    WINDOW series AS (PARTITION BY kri_id ORDER BY ts, reading_id)
), numbered AS (
    SELECT *, count(*) FILTER (begins) OVER (PARTITION BY kri_id ORDER BY ts, reading_id) AS episode
    FROM marked
    WHERE breach
)
SELECT
    kri_id, episode, min(ts) AS started_at, max(ts) AS last_breach_at, count(*) AS readings,
    if(has_floor, min(value), max(value)) AS worst_value,
    last(next_ts ORDER BY ts, reading_id) AS recovered_at
FROM numbered
GROUP BY kri_id, episode, has_floor
