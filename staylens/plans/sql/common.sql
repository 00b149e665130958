-- current bookings: the latest version of every booking id
bk AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM bookings
  ) WHERE rn = 1
),
-- hotels whose cluster and city exist
geo_hotels AS (
  SELECT h.id AS hotel_id FROM hotels h
  JOIN clusters c ON h.cluster_id = c.id JOIN cities ci ON c.city_id = ci.id
),
live AS (
  SELECT h.id AS hotel_id, h.property_code, ci.name AS city_name
  FROM hotels h LEFT JOIN clusters c ON h.cluster_id = c.id LEFT JOIN cities ci ON c.city_id = ci.id
  WHERE h.status = 2
),
counted AS (
  SELECT *, datediff('day', checkin, checkout) AS nights,
         coalesce(selling_amount, amount) - coalesce(discount, 0) AS net
  FROM bk
  WHERE status IN (1, 2) AND checkin IS NOT NULL AND checkout IS NOT NULL AND checkout > checkin
),
cal AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(TIMESTAMP '2018-07-01', TIMESTAMP '2018-09-30', INTERVAL 1 DAY) t(d)
),
cal_all AS (
  SELECT CAST(d AS DATE) AS date
  FROM generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2020-12-31', INTERVAL 1 DAY) t(d)
),
nightly AS (
  SELECT b.hotel_id, cal.date, sum(CAST(b.net AS DOUBLE) / b.nights) AS rev
  FROM counted b JOIN cal ON cal.date >= b.checkin AND cal.date < b.checkout
  WHERE b.hotel_id IN (SELECT hotel_id FROM geo_hotels)
  GROUP BY b.hotel_id, cal.date
),
sub_days AS (
  SELECT s.subscription_id, s.hotel_id, l.city_name, cal.date,
         CAST(datediff('day', DATE '2018-07-01', cal.date) + 1 AS INTEGER) AS day,
         coalesce(n.rev, 0) AS rev,
         coalesce(n.rev, 0) * CAST(s.revenue_percentage AS DOUBLE) / 100 AS take_incr
  FROM subscriptions s
  JOIN live l ON s.hotel_id = l.hotel_id
  JOIN cal ON cal.date BETWEEN s.start_date AND s.end_date
  LEFT JOIN nightly n ON n.hotel_id = s.hotel_id AND n.date = cal.date
),
daily AS (
  SELECT CAST(datediff('day', DATE '2018-07-01', cal.date) + 1 AS INTEGER) AS day, cal.date,
         count(DISTINCT sd.hotel_id) AS n,
         CASE WHEN count(sd.subscription_id) = 0 THEN 0.0
              WHEN count(sd.take_incr) < count(sd.subscription_id) THEN NULL
              ELSE sum(sd.take_incr) END AS take_incr
  FROM cal LEFT JOIN sub_days sd ON sd.date = cal.date
  GROUP BY cal.date
),
participation AS (
  SELECT city_name, count(DISTINCT hotel_id) AS n, sum(rev) AS rev FROM sub_days GROUP BY city_name
),
contracts AS (
  SELECT d.hotel_id, h.property_code, h.name AS hotel_name, d.agreement_id,
         a.default_rooms AS contracted_rooms, d.valid_from, d.valid_till,
         et.enum_val AS contract_type, c.name AS cluster, c.id AS cluster_id,
         ci.name AS city, hb.name AS hub, es.enum_val AS status
  FROM hotel_agreement_details d
  JOIN agreements a ON a.id = d.agreement_id
  JOIN hotels h ON h.id = d.hotel_id
  LEFT JOIN clusters c ON c.id = h.cluster_id
  LEFT JOIN cities ci ON ci.id = c.city_id
  LEFT JOIN hubs hb ON hb.id = ci.hub_id
  LEFT JOIN enums et ON et.table_name = 'agreements' AND et.column_name = 'agreement_type'
                    AND et.enum_key = a.agreement_type
  LEFT JOIN enums es ON es.table_name = 'hotels' AND es.column_name = 'status' AND es.enum_key = h.status
  WHERE a.agreement_type IN (5, 6, 7) AND h.status = 2 AND h.id NOT IN (70, 5671, 9127)
    AND d.valid_from <= DATE '2018-09-30' AND d.valid_till >= DATE '2018-09-30'
),
flags AS (
  SELECT l.hotel_id, l.property_code, h.name, l.city_name,
         EXISTS (SELECT 1 FROM taggings t
                 WHERE t.taggable_id = l.hotel_id AND t.tag_name = 'frontier_communication') AS is_frontier,
         EXISTS (SELECT 1 FROM contracts k WHERE k.hotel_id = l.hotel_id) AS is_smart,
         coalesce(h.category = 5, false) AS is_flagship,
         coalesce(h.category = 5 AND lower(h.name) LIKE '%townhouse%', false) AS is_oth
  FROM live l JOIN hotels h ON h.id = l.hotel_id
),
categories AS (
  SELECT *, CASE WHEN is_frontier THEN 'Frontier' WHEN is_smart THEN 'Smart' WHEN is_oth THEN 'OTH'
                 WHEN is_flagship THEN 'Flagship' ELSE 'Marketplace' END AS hotel_cat
  FROM flags
),
cleared AS (
  SELECT row_no, property_code FROM property_sheet
  WHERE row_no > (SELECT min(row_no) FROM property_sheet) AND flag = '0'
),
flagged AS (
  SELECT hotel_id, property_code, city_name FROM categories
  WHERE hotel_cat = 'Smart' AND property_code IN (SELECT property_code FROM cleared)
),
eligibility AS (
  SELECT e.city_name, e.total_eligible, c.total_c3_smart
  FROM (SELECT city_name, count(DISTINCT hotel_id) AS total_eligible FROM live
        WHERE hotel_id IN (SELECT hotel_id FROM offers) GROUP BY city_name) e
  JOIN (SELECT city_name, count(DISTINCT hotel_id) AS total_c3_smart FROM flagged GROUP BY city_name) c
    ON e.city_name IS NOT DISTINCT FROM c.city_name
),
contracted AS (
  SELECT p.city AS city_name, n.n, p.hub
  FROM (SELECT DISTINCT city, hub FROM contracts) p
  JOIN (SELECT city, count(DISTINCT hotel_id) AS n FROM contracts GROUP BY city) n
    ON p.city IS NOT DISTINCT FROM n.city
),
city_card AS (
  SELECT p.city_name, p.n AS total_opted, e.total_eligible, e.total_c3_smart AS total_c30_smart,
         k.n AS total_smart, CAST(p.n AS DOUBLE) / e.total_eligible * 100 AS opt_percent
  FROM participation p
  JOIN eligibility e ON p.city_name IS NOT DISTINCT FROM e.city_name
  JOIN (SELECT DISTINCT city_name, n FROM contracted) k ON k.city_name IS NOT DISTINCT FROM p.city_name
),
offers_p AS (
  SELECT hotel_id, take_rate_increase,
         CAST(take_rate_increase AS DECIMAL(18, 12)) AS rate_key,
         CASE WHEN regexp_matches(regexp_replace(current_revenue, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
              THEN CAST(regexp_replace(current_revenue, '^\s+|\s+$', '', 'g') AS DOUBLE) END
           AS current_revenue_num,
         CASE WHEN regexp_matches(regexp_replace(revenue_delta, '^\s+|\s+$', '', 'g'),
                                  '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$')
              THEN CAST(regexp_replace(revenue_delta, '^\s+|\s+$', '', 'g') AS DOUBLE) END
           AS revenue_delta_num
  FROM offers
),
act AS (
  SELECT * FROM subscriptions WHERE status = 'active'
),
attributed AS (
  SELECT s.subscription_id, s.hotel_id, sum(CAST(b.net AS DOUBLE) / b.nights) AS rev
  FROM act s
  JOIN counted b ON b.hotel_id = s.hotel_id
  JOIN cal_all c ON c.date >= b.checkin AND c.date < b.checkout
                AND c.date >= s.start_date AND c.date <= least(s.end_date, DATE '2018-09-30')
  WHERE s.start_date IS NOT NULL AND s.end_date IS NOT NULL
    AND b.source IN (17, 21, 12, 23)
    AND CAST((b.created_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE) >= s.start_date
    AND b.hotel_id IN (SELECT hotel_id FROM geo_hotels)
  GROUP BY s.subscription_id, s.hotel_id
),
matched AS (
  SELECT s.subscription_id, s.hotel_id, l.city_name, s.start_date, s.end_date,
         CAST(s.revenue_percentage AS DOUBLE) / 100 AS take_rate_increase,
         o.current_revenue_num AS current_revenue, o.revenue_delta_num AS revenue_delta
  FROM act s
  JOIN live l ON l.hotel_id = s.hotel_id
  JOIN offers_p o ON o.hotel_id = s.hotel_id
   AND o.rate_key = CAST(CAST(s.revenue_percentage AS DOUBLE) / 100 AS DECIMAL(18, 12))
),
analysis_base AS (
  SELECT m.*, a.subscription_id AS rev_subscription_id, a.rev,
         CAST(CASE WHEN m.end_date IS NULL THEN NULL
                   ELSE datediff('day', m.start_date, least(m.end_date, DATE '2018-09-30')) END AS INTEGER)
           AS boosted_days
  FROM matched m JOIN attributed a ON a.hotel_id = m.hotel_id
),
analysis_b AS (
  SELECT *, current_revenue / 7 AS revenue_before_boost_perday,
         rev / CASE WHEN boosted_days > 0 THEN boosted_days WHEN boosted_days IS NOT NULL THEN 1 END
           AS revenue_after_boost_perday
  FROM analysis_base
),
analysis_p AS (
  SELECT *, revenue_before_boost_perday * (1 + revenue_delta / 100) AS revenue_promised_after_boost
  FROM analysis_b
),
analysis_r AS (
  SELECT *,
    CASE WHEN revenue_after_boost_perday IS NULL OR revenue_before_boost_perday IS NULL THEN NULL
         WHEN revenue_before_boost_perday = 0 THEN
           CASE WHEN revenue_after_boost_perday - revenue_before_boost_perday > 0 THEN 'inf'::DOUBLE
                WHEN revenue_after_boost_perday - revenue_before_boost_perday < 0 THEN '-inf'::DOUBLE END
         ELSE (revenue_after_boost_perday - revenue_before_boost_perday) / revenue_before_boost_perday * 100
    END AS delta_actual,
    CASE WHEN revenue_after_boost_perday IS NULL OR revenue_promised_after_boost IS NULL THEN NULL
         WHEN revenue_promised_after_boost = 0 THEN
           CASE WHEN revenue_after_boost_perday - revenue_promised_after_boost > 0 THEN 'inf'::DOUBLE
                WHEN revenue_after_boost_perday - revenue_promised_after_boost < 0 THEN '-inf'::DOUBLE END
         ELSE (revenue_after_boost_perday - revenue_promised_after_boost) / revenue_promised_after_boost * 100
    END AS delta_from_promised,
    CASE WHEN revenue_after_boost_perday IS NULL OR revenue_promised_after_boost IS NULL THEN NULL
         WHEN revenue_promised_after_boost = 0 THEN
           CASE WHEN revenue_after_boost_perday > 0 THEN 'inf'::DOUBLE
                WHEN revenue_after_boost_perday < 0 THEN '-inf'::DOUBLE END
         ELSE revenue_after_boost_perday / revenue_promised_after_boost * 100
    END AS percent_delivered
  FROM analysis_p
),
analysis AS (
  SELECT subscription_id, hotel_id, city_name, start_date, end_date, take_rate_increase,
         current_revenue, revenue_delta, rev_subscription_id, rev, boosted_days,
         revenue_before_boost_perday, revenue_promised_after_boost, revenue_after_boost_perday,
         delta_actual, delta_from_promised, percent_delivered,
         CASE WHEN percent_delivered > 100 THEN 'overdelivered'
              WHEN percent_delivered > 85 AND percent_delivered < 100 THEN 'atleast 85% delivered'
              WHEN percent_delivered IS NOT NULL THEN 'under delivered' END AS delivery_status
  FROM analysis_r
),
