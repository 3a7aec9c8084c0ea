-- uses: parsed_times
SELECT *, year(ts)::INTEGER AS year, month(ts)::INTEGER AS month, day(ts)::INTEGER AS day
FROM parsed_times
