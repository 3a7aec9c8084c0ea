-- uses: volume_sorted_export
WITH listed AS (
    SELECT 'all' AS listing, * FROM volume_sorted_export
    UNION ALL
    SELECT 'numeric', * REPLACE (row_number() OVER (ORDER BY sort_position) AS sort_position)
    FROM volume_sorted_export
    WHERE volume IS NOT NULL
)
SELECT * REPLACE (sort_position::INTEGER AS sort_position) FROM listed WHERE sort_position <= 20
