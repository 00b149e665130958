WITH
-- @common
statements AS (
  SELECT * FROM (VALUES (DATE '2018-07-01', DATE '2018-07-31'), (DATE '2018-08-01', DATE '2018-08-31'),
                        (DATE '2018-09-01', DATE '2018-09-30')) t(statement_month, drawn_on)
),
known AS (
  SELECT t.statement_month, t.drawn_on, b.* FROM statements t
  JOIN bookings b ON CAST(b.updated_at + INTERVAL 330 MINUTE AS DATE) <= t.drawn_on
  QUALIFY row_number() OVER (PARTITION BY t.statement_month, b.id ORDER BY b.updated_at DESC) = 1
),
revenue AS (
  SELECT k.statement_month, k.hotel_id, c.date,
         sum(CAST(coalesce(k.selling_amount, k.amount) - coalesce(k.discount, 0) AS DOUBLE) / datediff('day', k.checkin, k.checkout)) AS rev
  FROM known k JOIN cal c ON c.date >= k.checkin AND c.date < k.checkout
  WHERE k.status IN (1, 2) AND k.hotel_id IN (SELECT hotel_id FROM geo_hotels)
  GROUP BY ALL
),
takes AS (
  SELECT t.statement_month, s.subscription_id, CAST(date_trunc('month', c.date) AS DATE) AS service_month, s.hotel_id,
         sum(coalesce(r.rev, 0) * CAST(s.revenue_percentage AS DOUBLE) / 100) AS take
  FROM statements t
  JOIN subscriptions s ON CAST(s.created_at + INTERVAL 330 MINUTE AS DATE) <= t.drawn_on
  JOIN live l ON l.hotel_id = s.hotel_id
  JOIN cal c ON c.date BETWEEN s.start_date AND s.end_date AND c.date <= t.drawn_on
  LEFT JOIN revenue r ON r.statement_month = t.statement_month AND r.hotel_id = s.hotel_id AND r.date = c.date
  GROUP BY ALL
)
SELECT n.statement_month, n.subscription_id, n.service_month, n.hotel_id, n.take,
       CASE WHEN n.take IS NOT NULL THEN coalesce(p.take, 0) END AS billed, n.take - coalesce(p.take, 0) AS due
FROM takes n LEFT JOIN takes p
  ON p.subscription_id = n.subscription_id AND p.service_month = n.service_month
 AND p.statement_month = n.statement_month - INTERVAL 1 MONTH
