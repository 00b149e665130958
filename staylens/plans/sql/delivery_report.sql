WITH
-- @common
_ AS (SELECT 1)
SELECT delivery_status, count(*) AS number FROM analysis WHERE delivery_status IS NOT NULL
GROUP BY delivery_status
UNION ALL
SELECT 'Total', count(*) FROM analysis WHERE delivery_status IS NOT NULL HAVING count(*) > 0
