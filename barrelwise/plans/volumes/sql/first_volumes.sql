-- uses: ascending_volumes
SELECT
    (row_number() OVER (
        ORDER BY volume NULLS FIRST, ts_text NULLS FIRST, province NULLS FIRST, city NULLS FIRST
    ))::INTEGER AS sort_position,
    *
FROM ascending_volumes
QUALIFY sort_position <= 20
