-- uses: latest_readings
SELECT
    kri_id, reading_id, ts, value, threshold, kri_type,
    coalesce(
        NOT isnan(value) AND NOT isnan(threshold)
        AND if(kri_type = 'Higher Better', value <= threshold, value >= threshold),
        false
    ) AS breach
FROM latest_readings LEFT JOIN kri_rules USING (kri_id)
WHERE recency = 1
