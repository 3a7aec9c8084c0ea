-- Every row of volume_rows with its time and its three readings of the volume.
SELECT
    ts AS ts_text, province, city, loaded_at,
    CASE WHEN regexp_full_match(ts, ' *\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:[0-5]\d)? *')
        AND trim(ts, ' ') >= '0001' THEN try_cast(trim(ts, ' ') AS TIMESTAMP) END AS lifted_at,
    CASE WHEN regexp_full_match(volume, ' *[+-]?\d{1,12}(\.\d+)? *')
        THEN trim(volume, ' ') END AS number_text,
    number_text::DECIMAL(18, 5) AS exact_volume,
    try_cast(split_part(number_text, '.', 1) AS INTEGER) AS truncated_volume,
    CASE WHEN NOT contains(number_text, '.') THEN truncated_volume END AS strict_volume
FROM volume_rows
