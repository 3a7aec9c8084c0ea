-- uses: typed_volume_rows
WITH loaded AS (
    SELECT
        lifted_at::DATE AS day, province, timezone('UTC', loaded_at)::DATE AS loaded_on,
        exact_volume AS barrels
    FROM typed_volume_rows
    WHERE lifted_at IS NOT NULL AND exact_volume IS NOT NULL
), versions AS (
    SELECT DISTINCT day, province, loaded_on AS known_from FROM loaded
)
SELECT
    versions.*,
    min(loaded_on) FILTER (loaded_on > known_from) AS known_to,
    count(*) FILTER (loaded_on <= known_from) AS reports,
    (sum(barrels) FILTER (loaded_on <= known_from))::DECIMAL(28, 5) AS total_volume
FROM versions
JOIN loaded ON versions.day = loaded.day AND versions.province IS NOT DISTINCT FROM loaded.province
GROUP BY ALL
