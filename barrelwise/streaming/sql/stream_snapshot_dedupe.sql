-- uses: valid_quotes
SELECT DISTINCT ON (currency, captured_at) * EXCLUDE (appended_at)
FROM valid_quotes
ORDER BY appended_at, partition_id, msg_offset
