-- uses: usable_rates
SELECT
    curr, ts::DATE AS day, last(midrate ORDER BY ts, midrate) AS midrate,
    max(ts) AS rate_ts, count(DISTINCT ts) AS captures
FROM usable_rates
GROUP BY ALL
