SELECT
    reading_id, kri_id, value, threshold, kri_type,
    coalesce(
        NOT isnan(value) AND NOT isnan(threshold)
        AND if(kri_type = 'Higher Better', value <= threshold, value >= threshold),
        false
    ) AS breach
FROM kri_readings LEFT JOIN kri_rules USING (kri_id)
