-- uses: watchlist_history, complete_watchlist_entries
SELECT * FROM watchlist_history SEMI JOIN complete_watchlist_entries USING (entry_id)
