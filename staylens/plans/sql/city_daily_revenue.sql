WITH
-- @common
hc AS (
  SELECT h.id AS hotel_id, ci.name AS city_name FROM hotels h
  JOIN clusters c ON c.id = h.cluster_id JOIN cities ci ON ci.id = c.city_id
)
SELECT hc.city_name, n.date, count(DISTINCT n.hotel_id) AS hotels, sum(n.rev) AS rev
FROM nightly n JOIN hc ON hc.hotel_id = n.hotel_id GROUP BY 1, 2
