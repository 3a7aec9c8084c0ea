WITH heard AS (
    SELECT
        kri_id,
        timezone('UTC', max(ts) FILTER (isfinite(value) AND ts <= '2024-02-01 00:00:00+00'))
            AS last_ts
    FROM kri_readings
    WHERE kri_id IS NOT NULL
    GROUP BY kri_id
)
SELECT
    kri_id,
    CASE
        WHEN kri_rules.kri_id IS NULL THEN 'no_rule'
        WHEN threshold IS NULL OR isnan(threshold) THEN 'no_threshold'
        WHEN last_ts IS NULL THEN 'no_readings'
        WHEN last_ts < TIMESTAMP '2024-02-01' - INTERVAL 168 HOUR THEN 'silent'
    END AS problem,
    last_ts, recipient
FROM heard FULL JOIN kri_rules USING (kri_id)
WHERE problem IS NOT NULL
