-- uses: judged_readings
WITH changes AS (
    SELECT * FROM judged_readings
    QUALIFY breach <> lag(breach, 1, false) OVER (PARTITION BY kri_id ORDER BY ts, reading_id)
), episodes AS (
    SELECT
        kri_id, ts, reading_id,
        lead(ts) OVER (PARTITION BY kri_id ORDER BY ts, reading_id) AS ended_at
    FROM changes
    QUALIFY breach
), entries AS (
    SELECT entry_id, kri_id AS named, timezone('UTC', ts) AS logged_at
    FROM kri_watchlist
    WHERE kri_id IS NOT NULL AND ts IS NOT NULL
), pairs AS (
    SELECT * FROM episodes
    LEFT JOIN entries
    ON named = kri_id AND logged_at >= ts AND logged_at < coalesce(ended_at, 'infinity')
)
SELECT
    if(count(entry_id) > 0, 'logged', 'missed') AS status, kri_id, ts, reading_id,
    first(entry_id ORDER BY logged_at, entry_id) AS entry_id, count(named) AS entries,
    (epoch_us(min(logged_at)) - epoch_us(ts)) / 1e6 AS delay_seconds
FROM pairs
GROUP BY kri_id, ts, reading_id
UNION ALL
SELECT 'unmatched', named, logged_at, NULL, entry_id, NULL, NULL
FROM entries ANTI JOIN pairs USING (entry_id)
