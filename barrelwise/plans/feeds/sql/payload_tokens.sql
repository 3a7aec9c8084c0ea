-- uses: tick_split_parse
SELECT * EXCLUDE (ts) FROM tick_split_parse
