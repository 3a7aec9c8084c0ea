SELECT
    kri_id,
    (row_number() OVER (PARTITION BY kri_id ORDER BY ts DESC NULLS LAST, reading_id DESC))::INTEGER
        AS recency,
    reading_id, timezone('UTC', ts) AS ts, value, city
FROM kri_readings
WHERE kri_id IS NOT NULL
QUALIFY recency <= 10
