WITH
-- @common
changes AS (
  SELECT DISTINCT subscription_id, status, changed_at,
         CAST((changed_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE) AS changed_on
  FROM subscription_changes
),
promises AS (
  SELECT DISTINCT s.subscription_id, s.hotel_id, s.start_date, s.end_date, o.current_revenue_num AS cr, o.revenue_delta_num AS rd
  FROM subscriptions s JOIN live l ON l.hotel_id = s.hotel_id
  JOIN offers_p o ON o.hotel_id = s.hotel_id
   AND o.rate_key = CAST(CAST(s.revenue_percentage AS DOUBLE) / 100 AS DECIMAL(18, 12))
),
active_days AS (
  SELECT p.*, c.date FROM promises p JOIN cal c ON c.date BETWEEN p.start_date AND p.end_date
  WHERE (SELECT arg_max(coalesce(h.status, ''), h.changed_at) FROM changes h
         WHERE h.subscription_id = p.subscription_id AND h.changed_on <= c.date) = 'active'
),
earned AS (
  SELECT s.subscription_id, c.date, sum(CAST(b.net AS DOUBLE) / b.nights) AS rev
  FROM subscriptions s JOIN counted b ON b.hotel_id = s.hotel_id
  JOIN cal_all c ON c.date >= b.checkin AND c.date < b.checkout AND c.date BETWEEN s.start_date AND s.end_date
  WHERE b.source IN (17, 21, 12, 23) AND b.hotel_id IN (SELECT hotel_id FROM geo_hotels)
    AND CAST((b.created_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE) >= s.start_date
  GROUP BY s.subscription_id, c.date
),
figures AS (
  SELECT a.*, coalesce((SELECT sum(e.rev) FROM earned e
                        WHERE e.subscription_id = a.subscription_id AND e.date <= a.date), 0) AS rev
  FROM active_days a
),
perday AS (
  SELECT *, cr / 7 * (1 + rd / 100) AS promised, rev / greatest(datediff('day', start_date, date), 1) AS actual FROM figures
),
percent AS (
  SELECT *, CASE WHEN promised IS NULL THEN NULL
                 WHEN promised <> 0 THEN actual / promised * 100
                 WHEN actual > 0 THEN 'inf'::DOUBLE WHEN actual < 0 THEN '-inf'::DOUBLE END AS delivered
  FROM perday
),
timeline AS (
  SELECT subscription_id, hotel_id, date, rev AS rev_to_date, promised AS promised_perday, actual AS actual_perday,
         delivered AS percent_delivered,
         CASE WHEN delivered > 100 THEN 'overdelivered'
              WHEN delivered > 85 AND delivered < 100 THEN 'atleast 85% delivered'
              WHEN delivered IS NOT NULL THEN 'under delivered' END AS delivery_status
  FROM percent
)
SELECT * FROM timeline
