WITH
-- @common
_ AS (SELECT 1)
SELECT hotel_id, property_code, city_name FROM live
