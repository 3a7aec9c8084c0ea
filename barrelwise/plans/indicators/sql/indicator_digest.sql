-- uses: complete_watchlist_entries, indicator_breaches
SELECT
    (row_number() OVER (ORDER BY entry.ts, entry_id))::INTEGER AS line_no,
    entry_id, kri_id, entry.value, city, entry.ts,
    (SELECT least(count(*), 10)::INTEGER FROM kri_readings WHERE kri_id = entry.kri_id)
        AS history_rows,
    coalesce(breach, false) AS breach, '01 February, 2024' AS report_date
FROM complete_watchlist_entries AS entry LEFT JOIN indicator_breaches USING (kri_id)
