WITH
-- @common
hh AS (
  SELECT h.id AS hotel_id, hb.name AS hub_name FROM hotels h
  LEFT JOIN clusters c ON c.id = h.cluster_id LEFT JOIN cities ci ON ci.id = c.city_id
  LEFT JOIN hubs hb ON hb.id = ci.hub_id
)
SELECT hh.hub_name, sd.date, count(DISTINCT sd.hotel_id) AS n,
       CASE WHEN count(sd.take_incr) < count(*) THEN NULL ELSE sum(sd.take_incr) END AS take_incr,
       sum(sd.rev) AS rev
FROM sub_days sd LEFT JOIN hh ON hh.hotel_id = sd.hotel_id GROUP BY 1, 2
