-- uses: latest_readings
SELECT kri_id, ts, value FROM latest_readings WHERE recency = 1
