-- uses: valid_quotes
WITH old_rates AS (
    SELECT curr, timezone('UTC', ts) AS ts, max(midrate) AS old_midrate
    FROM midrates
    WHERE curr IS NOT NULL AND ts IS NOT NULL AND isfinite(midrate)
    GROUP BY ALL
), new_rates AS (
    SELECT
        currency AS curr, captured_at AS ts,
        last(mid_rate ORDER BY appended_at, partition_id, msg_offset) AS new_midrate
    FROM valid_quotes
    GROUP BY ALL
)
SELECT
    curr, ts, coalesce(new_midrate, old_midrate) AS midrate, old_midrate,
    CASE
        WHEN old_midrate IS NULL THEN 'inserted'
        WHEN new_midrate IS NULL THEN 'kept'
        WHEN new_midrate = old_midrate THEN 'unchanged'
        ELSE 'updated'
    END AS action
FROM old_rates FULL JOIN new_rates USING (curr, ts)
