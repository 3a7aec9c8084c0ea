-- uses: valid_quotes
SELECT currency, captured_at, mid_rate, count(*) AS sent FROM valid_quotes GROUP BY ALL
