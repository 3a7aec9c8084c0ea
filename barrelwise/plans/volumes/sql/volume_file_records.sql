-- uses: volume_file_lines
SELECT * FROM volume_file_lines WHERE line_no > 1
