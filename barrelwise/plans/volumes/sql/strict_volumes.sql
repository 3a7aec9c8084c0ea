-- uses: volume_file_records
SELECT ts_text AS ts, strict_volume AS volume, province, city FROM volume_file_records
