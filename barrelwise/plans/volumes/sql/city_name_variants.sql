WITH spellings AS (
    SELECT
        city, count(*) AS reports,
        lower(regexp_replace(city, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g')) AS folded
    FROM volume_rows
    GROUP BY city
)
SELECT
    city, reports,
    first(city) OVER (PARTITION BY folded ORDER BY reports DESC, city) AS usual_city,
    (sum(reports) OVER (PARTITION BY folded))::BIGINT AS group_reports
FROM spellings
WHERE folded <> ''
QUALIFY count(*) OVER (PARTITION BY folded) > 1
