WITH
-- @common
_ AS (SELECT 1)
SELECT k.hub, sum(c.total_opted) AS total_opted, sum(c.total_eligible) AS total_eligible,
       sum(c.total_c30_smart) AS total_c30_smart, sum(c.total_smart) AS total_smart,
       CAST(sum(c.total_opted) AS DOUBLE) / sum(c.total_eligible) * 100 AS opt_percent
FROM city_card c
JOIN (SELECT DISTINCT city_name, hub FROM contracted) k ON k.city_name IS NOT DISTINCT FROM c.city_name
WHERE k.hub IS NOT NULL
GROUP BY k.hub
