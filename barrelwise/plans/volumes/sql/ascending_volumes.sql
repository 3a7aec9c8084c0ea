-- uses: truncated_volumes
SELECT volume, ts AS ts_text, province, city FROM truncated_volumes ORDER BY ALL NULLS FIRST
