-- uses: truncated_volumes
SELECT province, sum(volume)::BIGINT AS sum_volume FROM truncated_volumes GROUP BY province
