WITH
-- @common
booked AS (
  SELECT DISTINCT hotel_id, CAST(created_at + INTERVAL 330 MINUTE AS DATE) AS day
  FROM bk WHERE status IN (1, 2) AND source IN (17, 21, 12, 23)
),
silent AS (
  SELECT s.subscription_id, s.hotel_id, c.date
  FROM subscriptions s JOIN hotels h ON h.id = s.hotel_id AND h.status = 2
  JOIN cal_all c ON c.date BETWEEN s.start_date AND least(s.end_date, DATE '2018-09-30')
  WHERE s.status = 'active' AND s.end_date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM booked b WHERE b.hotel_id = s.hotel_id AND b.day = c.date)
),
runs AS (
  SELECT *, date - CAST(row_number() OVER (PARTITION BY subscription_id ORDER BY date) AS INTEGER) AS run FROM silent
)
SELECT subscription_id, hotel_id, min(date) AS silent_from, max(date) AS silent_to, CAST(count(*) AS INTEGER) AS days
FROM runs GROUP BY subscription_id, hotel_id, run HAVING count(*) >= 7
