-- uses: valid_ticks
WITH spaced AS (
    SELECT symbol, ts, ts - lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS silence
    FROM valid_ticks
    WHERE symbol IS NOT NULL
), numbered AS (
    SELECT
        *, count(*) FILTER (silence > INTERVAL 30 MINUTE) OVER (PARTITION BY symbol ORDER BY ts)
            AS outages
    FROM spaced
)
SELECT symbol, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS ticks
FROM numbered
GROUP BY symbol, outages
