WITH
-- @common
_ AS (SELECT 1)
SELECT hotel_id, property_code, 'Frontier' AS segment FROM flags WHERE is_frontier
UNION ALL SELECT hotel_id, property_code, 'Smart' FROM flags WHERE is_smart AND NOT is_frontier
UNION ALL SELECT hotel_id, property_code, 'OTH' FROM flags WHERE is_oth AND NOT is_frontier
UNION ALL SELECT hotel_id, property_code, 'Flagship' FROM flags WHERE is_flagship AND NOT is_frontier
