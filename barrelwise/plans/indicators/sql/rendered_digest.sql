-- uses: indicator_digest
SELECT
    coalesce(list(kri_id ORDER BY line_no), []) AS kri_ids,
    coalesce(string_agg(printf(
        '<tr><td>%d</td><td>%.2f</td><td>%s</td><td>%s</td></tr>', line_no, value,
        city.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;'),
        strftime(ts, '%Y-%m-%d %H:%M:%S')
    ), '' ORDER BY line_no), '') AS rows_html
FROM indicator_digest
