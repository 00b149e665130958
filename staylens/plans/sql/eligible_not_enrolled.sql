WITH
-- @common
_ AS (SELECT 1)
SELECT l.hotel_id, l.property_code, l.city_name, c.hotel_cat, count(*) AS offers,
       max(o.take_rate_increase) AS best_rate
FROM live l JOIN offers o ON o.hotel_id = l.hotel_id LEFT JOIN categories c ON c.hotel_id = l.hotel_id
WHERE l.hotel_id NOT IN (SELECT hotel_id FROM sub_days)
GROUP BY l.hotel_id, l.property_code, l.city_name, c.hotel_cat
