WITH
-- @common
_ AS (SELECT 1)
SELECT h.id AS hotel_id, h.property_code, h.name, h.status, e.enum_val AS status_label, h.category,
       c.id AS cluster_id, c.name AS cluster_name, ci.id AS city_id, ci.name AS city_name,
       hb.id AS hub_id, hb.name AS hub_name
FROM hotels h
LEFT JOIN enums e ON e.table_name = 'hotels' AND e.column_name = 'status' AND e.enum_key = h.status
LEFT JOIN clusters c ON c.id = h.cluster_id
LEFT JOIN cities ci ON ci.id = c.city_id
LEFT JOIN hubs hb ON hb.id = ci.hub_id
