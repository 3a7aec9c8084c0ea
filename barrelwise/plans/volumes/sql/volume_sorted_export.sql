-- uses: typed_volume_rows
SELECT
    row_number() OVER (
        ORDER BY truncated_volume NULLS FIRST, ts_text NULLS FIRST,
            province NULLS FIRST, city NULLS FIRST
    ) AS sort_position,
    truncated_volume AS volume, ts_text, province, city
FROM typed_volume_rows
