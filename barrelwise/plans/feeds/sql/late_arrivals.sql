-- uses: typed_volume_rows, valid_ticks
WITH events AS (
    SELECT 'volume' AS feed, lifted_at::DATE AS day, timezone('UTC', loaded_at)::DATE AS arrived
    FROM typed_volume_rows
    WHERE lifted_at IS NOT NULL
    UNION ALL
    SELECT 'tick', ts::DATE, appended_at::DATE FROM valid_ticks
), delays AS (
    SELECT
        feed, (arrived - day)::INTEGER AS days_late, count(*) AS arrivals,
        count(DISTINCT day) AS event_dates
    FROM events
    GROUP BY ALL
)
SELECT
    *, sum(arrivals) OVER (own ORDER BY days_late) / sum(arrivals) OVER own AS share_arrived
FROM delays
WINDOW own AS (PARTITION BY feed)
