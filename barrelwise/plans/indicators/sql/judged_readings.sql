-- Readings with a time, a finite value and a finite threshold, and whether each is a breach.
SELECT
    reading_id, kri_id, timezone('UTC', ts) AS ts, value, city, threshold,
    kri_type IS NOT DISTINCT FROM 'Higher Better' AS has_floor,
    if(has_floor, value <= threshold, value >= threshold) AS breach
FROM kri_readings JOIN kri_rules USING (kri_id)
WHERE ts IS NOT NULL AND isfinite(value) AND isfinite(threshold)
