-- uses: latest_readings
SELECT
    entry_id, coalesce(recency, 0) AS recency, kri_id, reading_id,
    history.ts AS reading_ts, history.value AS reading_value
FROM (FROM kri_watchlist WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(value))
LEFT JOIN latest_readings AS history USING (kri_id)
