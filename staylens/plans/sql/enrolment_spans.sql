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
)
SELECT r.hotel_id, r.span_start, r.span_end, CAST(datediff('day', r.span_start, r.span_end) + 1 AS INTEGER) AS days,
       (SELECT count(*) FROM subscriptions s WHERE s.hotel_id = r.hotel_id AND s.start_date <= s.end_date
          AND s.start_date >= r.span_start AND s.end_date <= r.span_end) AS subscriptions
FROM runs r
