WITH
-- @common
_ AS (SELECT 1)
SELECT city_name, hotel_cat, count(*) AS hotels FROM categories GROUP BY 1, 2
