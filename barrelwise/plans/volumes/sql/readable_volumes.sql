-- uses: typed_volume_rows
SELECT
    province, city, lifted_at AS ts, lifted_at::DATE AS day,
    date_trunc('month', lifted_at)::DATE AS month_start, exact_volume AS volume
FROM typed_volume_rows
WHERE lifted_at IS NOT NULL AND exact_volume IS NOT NULL
