-- uses: usable_rates
WITH observed AS (
    SELECT DISTINCT 'midrate' AS kind, curr AS series, ts, 0 AS reading_id, midrate AS value
    FROM usable_rates
    UNION ALL
    SELECT 'indicator', kri_id, timezone('UTC', ts), reading_id, value
    FROM kri_readings
    WHERE kri_id IS NOT NULL AND isfinite(value)
)
SELECT
    ts::DATE AS summary_date, kind, series, count(*) AS observations, min(value) AS low_value,
    avg(value) AS mean_value, max(value) AS high_value,
    last(value ORDER BY ts, reading_id, value) AS close_value,
    if(ts < TIMESTAMP '2024-01-01', DATE '2024-01-01', DATE '2024-02-01') AS run_date
FROM observed
WHERE ts < TIMESTAMP '2024-02-01'
GROUP BY ALL
