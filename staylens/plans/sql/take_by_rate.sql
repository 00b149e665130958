WITH
-- @common
_ AS (SELECT 1)
SELECT s.revenue_percentage, sd.date, count(*) AS subscriptions, sum(sd.rev) AS rev, sum(sd.take_incr) AS take_incr
FROM sub_days sd JOIN subscriptions s ON s.subscription_id = sd.subscription_id GROUP BY 1, 2
