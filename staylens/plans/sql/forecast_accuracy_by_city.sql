WITH
-- @common
fc_subs AS (
  SELECT s.subscription_id, s.hotel_id, l.city_name, s.start_date,
         CAST(CAST(s.revenue_percentage AS DOUBLE) / 100 AS DECIMAL(18, 12)) AS rate_key
  FROM subscriptions s JOIN live l ON l.hotel_id = s.hotel_id
  WHERE s.start_date IS NOT NULL
),
hotel_nights AS (
  SELECT b.hotel_id, c.date, sum(CAST(b.net AS DOUBLE) / b.nights) AS rev
  FROM counted b JOIN cal_all c ON c.date >= b.checkin AND c.date < b.checkout
  WHERE b.hotel_id IN (SELECT hotel_id FROM geo_hotels)
  GROUP BY b.hotel_id, c.date
),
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
  SELECT hotel_id, rate_key, avg(current_revenue_num) AS offer_baseline_rev
  FROM offers_p GROUP BY hotel_id, rate_key
),
fc AS (
  SELECT s.city_name, f.actual_rev, f.history_rev * 7 / 28 AS forecast_rev,
         t.trend_forecast_rev, o.offer_baseline_rev
  FROM fc_subs s
  JOIN fc_fit f ON f.subscription_id = s.subscription_id
  JOIN fc_trend t ON t.subscription_id = s.subscription_id
  LEFT JOIN fc_offers o ON o.hotel_id = s.hotel_id AND o.rate_key = s.rate_key
)
SELECT city_name, count(*) AS subscriptions,
       sum(actual_rev) AS actual_rev, sum(forecast_rev) AS forecast_rev,
       sum(trend_forecast_rev) AS trend_forecast_rev,
       avg(abs(forecast_rev - actual_rev)) AS mean_abs_error,
       avg(abs(trend_forecast_rev - actual_rev)) AS mean_abs_error_trend,
       CASE WHEN sum(actual_rev) > 0 THEN sum(abs(forecast_rev - actual_rev)) * 100.0 / sum(actual_rev) END
         AS error_percent,
       CASE WHEN sum(actual_rev) > 0 THEN sum(abs(trend_forecast_rev - actual_rev)) * 100.0 / sum(actual_rev) END
         AS error_percent_trend,
       count(offer_baseline_rev) AS with_offer,
       sum(offer_baseline_rev) AS offer_baseline_rev,
       CASE WHEN sum(actual_rev) FILTER (WHERE offer_baseline_rev IS NOT NULL) > 0
            THEN sum(abs(offer_baseline_rev - actual_rev)) * 100.0
                 / sum(actual_rev) FILTER (WHERE offer_baseline_rev IS NOT NULL) END
         AS error_percent_offer
FROM fc GROUP BY city_name
