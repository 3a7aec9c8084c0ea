-- uses: newest_watchlist_entries
SELECT * FROM newest_watchlist_entries WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(value)
