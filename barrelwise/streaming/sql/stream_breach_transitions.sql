-- uses: judged_readings
WITH in_time AS (
    SELECT *
    FROM judged_readings
    QUALIFY ts = max(ts) OVER (PARTITION BY kri_id ORDER BY reading_id)
)
SELECT reading_id, kri_id, ts, value, if(breach, 'raised', 'cleared') AS event
FROM in_time
QUALIFY breach <> lag(breach, 1, false) OVER (PARTITION BY kri_id ORDER BY reading_id)
