-- uses: landing_dates
SELECT year, month, day, count(*) AS records, 0::BIGINT AS oversized_files
FROM landing_dates
GROUP BY year, month, day
