SELECT
    * REPLACE (timezone('UTC', ts) AS ts),
    (row_number() OVER (PARTITION BY kri_id ORDER BY ts DESC NULLS LAST, entry_id DESC))::INTEGER
        AS recency
FROM kri_watchlist
WHERE kri_id IS NOT NULL
QUALIFY recency <= 10
