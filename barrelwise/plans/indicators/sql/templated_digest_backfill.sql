WITH entries AS (
    SELECT * REPLACE (timezone('UTC', ts) AS ts) FROM kri_watchlist WHERE ts IS NOT NULL
), dates AS (
    SELECT DISTINCT ts::DATE AS report_date FROM entries
), newest AS (
    SELECT * FROM dates JOIN entries ON ts::DATE <= report_date
    QUALIFY row_number() OVER (PARTITION BY report_date ORDER BY ts DESC, entry_id DESC) <= 10
), lines AS (
    SELECT *, row_number() OVER (PARTITION BY report_date ORDER BY ts, entry_id) AS line_no
    FROM newest
    WHERE kri_id IS NOT NULL AND city IS NOT NULL AND NOT isnan(value)
), rendered AS (
    SELECT
        report_date,
        list(entry_id ORDER BY line_no) AS entry_ids,
        string_agg(printf(
            '<tr><td>%d</td><td>%.2f</td><td>%s</td><td>%s</td></tr>', line_no, value,
            city.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'),
            strftime(ts, '%Y-%m-%d %H:%M:%S')
        ), '' ORDER BY line_no) AS table_rows
    FROM lines
    GROUP BY report_date
)
SELECT
    report_date,
    coalesce(entry_ids, []) AS entry_ids,
    concat(
        '<p>', strftime(report_date, '%d %B, %Y'), '</p><table><tbody class="content-row">',
        table_rows, '</tbody></table>'
    ) AS html
FROM dates LEFT JOIN rendered USING (report_date)
