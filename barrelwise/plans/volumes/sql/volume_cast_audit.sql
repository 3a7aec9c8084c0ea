-- uses: volume_file_records
SELECT
    file_id, count(line_no) AS records, count(exact_volume) AS exact_count,
    count(truncated_volume) AS truncated_count, count(strict_volume) AS strict_count,
    sum(exact_volume)::DECIMAL(28, 5) AS exact_total,
    sum(truncated_volume)::BIGINT AS truncated_total, sum(strict_volume)::BIGINT AS strict_total
FROM volume_files LEFT JOIN volume_file_records USING (file_id)
GROUP BY file_id
