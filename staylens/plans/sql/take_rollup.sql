WITH
-- @common
hh AS (
  SELECT h.id AS hotel_id, hb.name AS hub_name FROM hotels h
  LEFT JOIN clusters c ON c.id = h.cluster_id LEFT JOIN cities ci ON ci.id = c.city_id
  LEFT JOIN hubs hb ON hb.id = ci.hub_id
),
e AS (
  SELECT sd.*, hh.hub_name, c.hotel_cat FROM sub_days sd
  LEFT JOIN hh ON hh.hotel_id = sd.hotel_id LEFT JOIN categories c ON c.hotel_id = sd.hotel_id
)
SELECT 'hub_cat' AS level, hub_name, hotel_cat, count(DISTINCT hotel_id) AS n,
       coalesce(sum(take_incr), 0) AS take_incr, sum(rev) AS rev FROM e GROUP BY hub_name, hotel_cat
UNION ALL
SELECT 'hub', hub_name, NULL, count(DISTINCT hotel_id), coalesce(sum(take_incr), 0), sum(rev)
FROM e GROUP BY hub_name
UNION ALL
SELECT 'total', NULL, NULL, count(DISTINCT hotel_id), coalesce(sum(take_incr), 0), sum(rev)
FROM e HAVING count(*) > 0
