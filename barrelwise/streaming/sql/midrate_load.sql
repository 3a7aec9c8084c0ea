-- uses: valid_quotes
SELECT captured_at AS ts, mid_rate AS midrate, currency AS curr FROM valid_quotes
