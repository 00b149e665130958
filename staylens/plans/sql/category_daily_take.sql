WITH
-- @common
_ AS (SELECT 1)
SELECT c.hotel_cat, sd.date, count(DISTINCT sd.hotel_id) AS n, sum(sd.rev) AS rev,
       CASE WHEN count(sd.take_incr) < count(*) THEN NULL ELSE sum(sd.take_incr) END AS take_incr
FROM sub_days sd JOIN categories c ON c.hotel_id = sd.hotel_id GROUP BY 1, 2
