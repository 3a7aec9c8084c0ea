-- uses: valid_quotes
SELECT captured_at AS timestamp, mid_rate AS midrate, currency AS curr, partition_id, msg_offset
FROM valid_quotes
