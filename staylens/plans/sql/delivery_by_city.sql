WITH
-- @common
_ AS (SELECT 1)
SELECT city_name, delivery_status, count(*) AS pairs, count(DISTINCT subscription_id) AS subscriptions,
       avg(CASE WHEN isfinite(percent_delivered) THEN percent_delivered END) AS mean_percent_delivered
FROM analysis GROUP BY 1, 2
