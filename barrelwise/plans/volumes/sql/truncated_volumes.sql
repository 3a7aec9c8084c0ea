-- uses: volume_file_records
SELECT ts_text AS ts, truncated_volume AS volume, province, city FROM volume_file_records
