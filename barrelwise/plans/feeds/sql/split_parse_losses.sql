-- uses: valid_ticks, tick_split_parse
SELECT
    tick.ts::DATE AS day, count(*) AS ticks,
    count(*) FILTER (cut.ts IS NULL) AS times_lost,
    count(*) FILTER (cut.ts <> tick.ts) AS times_altered,
    count(*) FILTER (try_cast(price_token AS DOUBLE) IS DISTINCT FROM price) AS prices_lost
FROM valid_ticks AS tick JOIN tick_split_parse AS cut USING (partition_id, msg_offset)
GROUP BY ALL
