WITH
-- @common
c2 AS (
  SELECT b.*, CASE
      WHEN h.id IS NULL THEN 'unknown_hotel'
      WHEN h.cluster_id IS NULL THEN 'no_cluster'
      WHEN c.id IS NULL THEN 'unknown_cluster'
      WHEN c.city_id IS NULL THEN 'no_city'
      WHEN ci.id IS NULL THEN 'unknown_city' END AS reason
  FROM counted b LEFT JOIN hotels h ON h.id = b.hotel_id LEFT JOIN clusters c ON c.id = h.cluster_id
  LEFT JOIN cities ci ON ci.id = c.city_id
),
nights AS (
  SELECT b.reason, b.id, CAST(b.net AS DOUBLE) / b.nights AS share
  FROM c2 b JOIN cal ON cal.date >= b.checkin AND cal.date < b.checkout WHERE b.reason IS NOT NULL
)
SELECT r.reason, r.bookings, coalesce(n.nights, 0) AS nights, coalesce(n.rev, 0) AS rev
FROM (SELECT reason, count(DISTINCT id) AS bookings FROM c2 WHERE reason IS NOT NULL GROUP BY reason) r
LEFT JOIN (SELECT reason, count(*) AS nights, sum(share) AS rev FROM nights GROUP BY reason) n
  ON n.reason = r.reason
