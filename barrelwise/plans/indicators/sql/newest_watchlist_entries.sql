SELECT * REPLACE (timezone('UTC', ts) AS ts)
FROM kri_watchlist
ORDER BY ts DESC NULLS LAST, entry_id DESC
LIMIT 10
