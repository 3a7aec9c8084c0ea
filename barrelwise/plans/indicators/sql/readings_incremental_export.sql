SELECT * REPLACE (timezone('UTC', ts) AS ts), timezone('UTC', ts)::DATE AS day FROM kri_readings
