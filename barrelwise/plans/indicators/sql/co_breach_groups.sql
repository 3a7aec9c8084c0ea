-- uses: judged_readings
WITH RECURSIVE cells AS (
    SELECT DISTINCT kri_id, city, ts::DATE AS day FROM judged_readings WHERE breach
), pairs AS (
    SELECT one.kri_id, other.kri_id AS partner
    FROM cells AS one JOIN cells AS other USING (city, day)
    WHERE one.kri_id <> other.kri_id
    GROUP BY ALL
    HAVING count(DISTINCT day) >= 3
), reachable AS (
    SELECT kri_id, partner FROM pairs
    UNION
    SELECT reachable.kri_id, pairs.partner
    FROM reachable JOIN pairs ON reachable.partner = pairs.kri_id
)
SELECT kri_id, min(partner) AS group_id, count(*) AS group_size, links
FROM reachable JOIN (SELECT kri_id, count(*) AS links FROM pairs GROUP BY kri_id) USING (kri_id)
GROUP BY ALL
