-- uses: truncated_volumes
SELECT sum(volume)::BIGINT AS sum_volume FROM truncated_volumes
