WITH
-- @common
_ AS (SELECT 1)
SELECT hotel_id, property_code, name, hotel_cat FROM categories
