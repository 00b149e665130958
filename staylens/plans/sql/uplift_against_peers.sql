WITH
-- @common
days AS (
  SELECT DISTINCT s.hotel_id, c.date FROM subscriptions s
  JOIN cal_all c ON c.date BETWEEN s.start_date AND s.end_date
),
islands AS (
  SELECT hotel_id, date, date - CAST(row_number() OVER (PARTITION BY hotel_id ORDER BY date) AS INTEGER) AS grp
  FROM days
),
runs AS (
  SELECT hotel_id, min(date) AS span_start, max(date) AS span_end FROM islands GROUP BY hotel_id, grp
),
history AS (
  SELECT b.hotel_id, c.date, sum(CAST(b.net AS DOUBLE) / b.nights) AS rev
  FROM counted b JOIN cal_all c ON c.date >= b.checkin AND c.date < b.checkout
  WHERE b.hotel_id IN (SELECT hotel_id FROM geo_hotels) GROUP BY b.hotel_id, c.date
),
peers AS (
  SELECT hotel_id, city_name FROM live WHERE city_name IS NOT NULL AND hotel_id NOT IN (SELECT hotel_id FROM subscriptions)
),
kept AS (
  SELECT r.*, l.city_name, least(r.span_end, DATE '2018-09-30') AS last FROM runs r JOIN live l ON l.hotel_id = r.hotel_id
  WHERE l.city_name IS NOT NULL AND r.span_start <= DATE '2018-09-30'
    AND NOT EXISTS (SELECT 1 FROM days d WHERE d.hotel_id = r.hotel_id AND d.date BETWEEN r.span_start - 7 AND r.span_start - 1)
),
city_history AS (
  SELECT p.city_name, h.date, sum(h.rev) AS rev FROM history h JOIN peers p ON p.hotel_id = h.hotel_id GROUP BY ALL
),
sums AS (
  SELECT hotel_id, span_start, datediff('day', span_start, last) + 1 AS n,
         (SELECT count(*) FROM peers p WHERE p.city_name = k.city_name) AS peers,
         coalesce((SELECT sum(rev) FROM history h WHERE h.hotel_id = k.hotel_id
                   AND h.date >= k.span_start - 7 AND h.date < k.span_start), 0) / 7 AS b,
         coalesce((SELECT sum(rev) FROM history h WHERE h.hotel_id = k.hotel_id
                   AND h.date >= k.span_start AND h.date <= k.last), 0) / n AS d,
         coalesce((SELECT sum(rev) FROM city_history h WHERE h.city_name = k.city_name
                   AND h.date >= k.span_start - 7 AND h.date < k.span_start), 0) / 7 AS pb,
         coalesce((SELECT sum(rev) FROM city_history h WHERE h.city_name = k.city_name
                   AND h.date >= k.span_start AND h.date <= k.last), 0) / n AS pd
  FROM kept k
),
expected AS (SELECT *, b * pd / nullif(pb, 0) AS e FROM sums)
SELECT hotel_id, span_start, CAST(n AS INTEGER) AS days, peers, b AS before_perday, d AS during_perday,
       pb AS peer_before_perday, pd AS peer_during_perday, e AS expected_perday, d - e AS uplift_perday,
       (d - e) / nullif(e, 0) * 100 AS uplift_percent
FROM expected
