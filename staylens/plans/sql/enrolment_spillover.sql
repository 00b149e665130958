WITH
-- @common
homes AS (
  SELECT l.hotel_id, h.cluster_id, hb.id AS hub_id
  FROM live l JOIN hotels h ON h.id = l.hotel_id JOIN clusters c ON c.id = h.cluster_id
  JOIN cities ci ON ci.id = c.city_id JOIN hubs hb ON hb.id = ci.hub_id
),
members AS (SELECT cluster_id, count(*) AS m FROM homes GROUP BY cluster_id),
shares AS (
  SELECT m.cluster_id, cal.date, m.m,
         (SELECT count(DISTINCT sd.hotel_id) FROM sub_days sd JOIN homes h ON h.hotel_id = sd.hotel_id
          WHERE h.cluster_id = m.cluster_id AND sd.date = cal.date) AS k
  FROM members m CROSS JOIN cal
),
-- every night of every never-enrolled hotel
panel AS (
  SELECT h.hub_id, h.cluster_id, h.hotel_id, s.date, coalesce(n.rev, 0) AS y, CAST(s.k AS DOUBLE) / s.m AS x,
         CAST(s.k - first_value(s.k) OVER (PARTITION BY h.hotel_id ORDER BY s.date) AS DOUBLE) / s.m AS moved
  FROM homes h JOIN shares s ON s.cluster_id = h.cluster_id
  LEFT JOIN nightly n ON n.hotel_id = h.hotel_id AND n.date = s.date
  WHERE h.hotel_id NOT IN (SELECT hotel_id FROM subscriptions)
),
moves AS (
  SELECT hub_id, max(n) > 1 AS apart
  FROM (SELECT hub_id, count(DISTINCT moved) AS n FROM panel GROUP BY hub_id, date) GROUP BY hub_id
),
demeaned AS (
  SELECT hub_id, cluster_id, hotel_id,
         x - avg(x) OVER h - avg(x) OVER d + avg(x) OVER a AS r, y - avg(y) OVER h - avg(y) OVER d + avg(y) OVER a AS e
  FROM panel
  WINDOW h AS (PARTITION BY hotel_id), d AS (PARTITION BY hub_id, date), a AS (PARTITION BY hub_id)
),
slopes AS (
  SELECT hub_id, count(DISTINCT hotel_id) AS hotels, sum(r * e) / sum(r * r) AS b, sum(r * r) AS rr FROM demeaned GROUP BY hub_id
),
scores AS (
  SELECT d.hub_id, d.cluster_id, sum(d.r * (d.e - s.b * d.r)) AS s
  FROM demeaned d JOIN slopes s ON s.hub_id = d.hub_id GROUP BY ALL
),
errors AS (SELECT hub_id, sqrt(sum(s * s)) AS e, count(*) AS n FROM scores GROUP BY hub_id)
SELECT s.hub_id, s.hotels, CASE WHEN m.apart THEN s.b END AS spillover,
       CASE WHEN m.apart AND e.n >= 3 THEN e.e / s.rr END AS std_error
FROM slopes s JOIN moves m ON m.hub_id = s.hub_id JOIN errors e ON e.hub_id = s.hub_id
