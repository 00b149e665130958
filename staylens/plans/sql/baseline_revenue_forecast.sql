WITH
-- @common
fc_subs AS (
  SELECT s.subscription_id, s.hotel_id, l.city_name, s.start_date,
         CAST(CAST(s.revenue_percentage AS DOUBLE) / 100 AS DECIMAL(18, 12)) AS rate_key
  FROM subscriptions s JOIN live l ON l.hotel_id = s.hotel_id
  WHERE s.start_date IS NOT NULL
),
-- revenue per hotel and night over every night, not only the report window
hotel_nights AS (
  SELECT b.hotel_id, c.date, sum(CAST(b.net AS DOUBLE) / b.nights) AS rev
  FROM counted b JOIN cal_all c ON c.date >= b.checkin AND c.date < b.checkout
  WHERE b.hotel_id IN (SELECT hotel_id FROM geo_hotels)
  GROUP BY b.hotel_id, c.date
),
-- the 28 history nights and 7 baseline nights before each start, zero-filled
fc_nights AS (
  SELECT s.subscription_id, 35 - datediff('day', c.date, s.start_date) AS t,
         coalesce(h.rev, 0.0) AS y
  FROM fc_subs s
  JOIN cal_all c ON c.date BETWEEN s.start_date - 35 AND s.start_date - 1
  LEFT JOIN hotel_nights h ON h.hotel_id = s.hotel_id AND h.date = c.date
),
fc_fit AS (
  SELECT subscription_id,
         sum(y) FILTER (WHERE t < 28) AS history_rev,
         CAST(count(*) FILTER (WHERE t < 28 AND y > 0) AS INTEGER) AS history_nights,
         sum(y) FILTER (WHERE t >= 28) AS actual_rev,
         regr_slope(y, t) FILTER (WHERE t < 28) AS b,
         regr_intercept(y, t) FILTER (WHERE t < 28) AS a
  FROM fc_nights GROUP BY subscription_id
),
fc_trend AS (
  SELECT f.subscription_id, sum(greatest(0.0, f.a + f.b * r.t)) AS trend_forecast_rev
  FROM fc_fit f CROSS JOIN (SELECT range AS t FROM range(28, 35)) r
  GROUP BY f.subscription_id
),
fc_offers AS (
  SELECT hotel_id, rate_key, avg(current_revenue_num) AS offer_baseline_rev, count(*) AS offers
  FROM offers_p GROUP BY hotel_id, rate_key
)
SELECT s.subscription_id, s.hotel_id, s.city_name, s.start_date,
       CAST(s.start_date - 7 AS DATE) AS baseline_start,
       CAST(s.start_date - 1 AS DATE) AS baseline_end,
       f.history_rev, f.history_nights,
       f.history_rev * 7 / 28 AS forecast_rev,
       t.trend_forecast_rev, f.actual_rev,
       abs(f.history_rev * 7 / 28 - f.actual_rev) AS abs_error,
       o.offer_baseline_rev, CAST(coalesce(o.offers, 0) AS BIGINT) AS offers
FROM fc_subs s
JOIN fc_fit f ON f.subscription_id = s.subscription_id
JOIN fc_trend t ON t.subscription_id = s.subscription_id
LEFT JOIN fc_offers o ON o.hotel_id = s.hotel_id AND o.rate_key = s.rate_key
