-- uses: judged_readings, latest_readings
WITH breaching AS (
    SELECT
        *, count(*) OVER (PARTITION BY recipient) AS breaches,
        least(breaches, 10) + 1
            - row_number() OVER (PARTITION BY recipient ORDER BY ts DESC, reading_id DESC) AS n
    FROM judged_readings JOIN kri_rules USING (kri_id)
    WHERE breach AND recipient IS NOT NULL
        AND reading_id IN (SELECT reading_id FROM latest_readings WHERE recency = 1)
)
SELECT
    recipient, DATE '2024-02-01' AS report_date, breaches, list(kri_id ORDER BY n) AS kri_ids,
    string_agg(printf(
        '<tr><td>%d</td><td>%.2f</td><td>%s</td><td>%s</td></tr>', n, value,
        coalesce(city, '').replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'),
        strftime(ts, '%Y-%m-%d %H:%M:%S')
    ), '' ORDER BY n) AS rows_html
FROM breaching
WHERE n >= 1
GROUP BY recipient, breaches
