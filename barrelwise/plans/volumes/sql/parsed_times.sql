-- uses: volume_file_records
SELECT ts_text, ts FROM volume_file_records
