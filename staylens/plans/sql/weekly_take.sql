WITH
-- @common
wk AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, CAST(count(*) AS INTEGER) AS days
  FROM cal GROUP BY 1
),
agg AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, count(DISTINCT hotel_id) AS hotels,
         count(DISTINCT (hotel_id, date)) AS hotel_days,
         CASE WHEN count(take_incr) < count(*) THEN NULL ELSE sum(take_incr) END AS take_incr
  FROM sub_days GROUP BY 1
)
SELECT wk.week_start, wk.days, coalesce(agg.hotels, 0) AS hotels, coalesce(agg.hotel_days, 0) AS hotel_days,
       CASE WHEN agg.week_start IS NULL THEN 0.0 ELSE agg.take_incr END AS take_incr
FROM wk LEFT JOIN agg ON agg.week_start = wk.week_start
