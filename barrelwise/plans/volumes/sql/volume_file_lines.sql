-- Every line of volume_files that isn't blank, first lines included, split and typed.
WITH files AS (
    SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM volume_files
), lines AS (
    SELECT
        file_id, file_name, unnest(lines) AS raw_line,
        generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM files
), split AS (
    SELECT *, [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(',' || raw_line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS fields
    FROM lines
    WHERE trim(raw_line, ' ') <> ''
)
SELECT
    file_id, file_name, line_no, raw_line, len(fields) AS field_count,
    fields[1] AS ts_text, fields[2] AS volume_text, fields[3] AS province, fields[4] AS city,
    CASE WHEN regexp_full_match(ts_text, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:[0-5]\d)? *')
        AND trim(ts_text, ' ') >= '0001' THEN try_cast(trim(ts_text, ' ') AS TIMESTAMP) END AS ts,
    CASE WHEN regexp_full_match(volume_text, ' *[+-]?\d{1,12}(\.\d+)? *')
        THEN trim(volume_text, ' ') END AS number_text,
    number_text::DECIMAL(18, 5) AS exact_volume,
    try_cast(split_part(number_text, '.', 1) AS INTEGER) AS truncated_volume,
    CASE WHEN NOT contains(number_text, '.') THEN truncated_volume END AS strict_volume
FROM split
