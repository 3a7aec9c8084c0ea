-- uses: judged_readings
WITH trials AS (
    SELECT
        *, if(pct = 100, threshold, threshold * pct / 100) AS trial_threshold,
        if(has_floor, value <= trial_threshold, value >= trial_threshold) AS hit
    FROM (SELECT *, unnest([90, 95, 100, 105, 110]) AS pct FROM judged_readings)
), followed AS (
    SELECT *, lag(hit, 1, false) OVER (PARTITION BY kri_id, pct ORDER BY ts, reading_id) AS follows
    FROM trials
)
SELECT
    kri_id, pct, trial_threshold, count(*) AS readings, count(*) FILTER (hit) AS breaches,
    count(*) FILTER (hit AND NOT follows) AS alerts
FROM followed
GROUP BY ALL
