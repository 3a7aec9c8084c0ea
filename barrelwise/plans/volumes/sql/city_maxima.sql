-- uses: truncated_volumes
SELECT city, max(volume) AS max_volume FROM truncated_volumes GROUP BY city
