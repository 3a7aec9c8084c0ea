-- Every message with its shape, and the time and value of a quote or a tick where they are sound.
WITH parsed AS (
    SELECT *, try_cast(try(decode(msg_value)) AS JSON) AS outermost FROM feed_messages
), unwrapped AS (
    SELECT
        *, coalesce(json_type(outermost) = 'VARCHAR', false) AS is_string,
        if(is_string, try_cast(outermost ->> '$' AS JSON), outermost) AS body
    FROM parsed
), shaped AS (
    SELECT
        *,
        CASE
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'corrupt'
            WHEN list_has_all(json_keys(body), ['Mata Uang', 'Tanggal', 'Middle Rate']) THEN 'fx'
            WHEN list_has_all(json_keys(body), ['Tanggal', 'Middle Rate']) THEN 'policy'
            WHEN list_has_all(json_keys(body), ['timestamp', 'price']) THEN 'tick'
            ELSE 'unknown'
        END AS shape
    FROM unwrapped
), fields AS (
    SELECT
        *,
        trim(if(shape = 'tick', body ->> '/timestamp', body ->> '/Tanggal'), ' ') AS time_text,
        json_extract(body, if(shape = 'tick', '/price', '/Middle Rate')) AS amount
    FROM shaped
)
SELECT
    partition_id, msg_offset, timezone('UTC', appended_at) AS appended_at, shape,
    is_string AND shape <> 'corrupt' AS encoded_twice, try(decode(msg_key)) AS symbol,
    if(json_type(body, '/Mata Uang') = 'VARCHAR', body ->> '/Mata Uang', NULL) AS currency,
    CASE WHEN shape IN ('fx', 'tick') AND time_text >= '0001'
        AND regexp_full_match(time_text, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):\d\d:[0-5]\d)?')
        THEN try_cast(time_text AS TIMESTAMP) END AS ts,
    CASE WHEN shape IN ('fx', 'tick') AND isfinite(try_cast(amount ->> '$' AS DOUBLE)) AND (
        json_type(amount) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR regexp_full_match(amount ->> '$', ' *[+-]?\d{1,12}(\.\d+)? *')
    ) THEN try_cast(amount ->> '$' AS DOUBLE) END AS value
FROM fields
