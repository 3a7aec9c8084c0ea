SELECT curr, timezone('UTC', ts) AS ts, midrate
FROM midrates
WHERE curr IS NOT NULL AND ts IS NOT NULL AND isfinite(midrate) AND midrate > 0
