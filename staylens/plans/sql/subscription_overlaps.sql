WITH
-- @common
_ AS (SELECT 1)
SELECT a.hotel_id, a.subscription_id AS subscription_id_a, b.subscription_id AS subscription_id_b,
       a.status AS status_a, b.status AS status_b,
       greatest(a.start_date, b.start_date) AS overlap_start, least(a.end_date, b.end_date) AS overlap_end,
       CAST(datediff('day', greatest(a.start_date, b.start_date), least(a.end_date, b.end_date)) + 1 AS INTEGER)
         AS overlap_days
FROM subscriptions a JOIN subscriptions b
  ON a.hotel_id = b.hotel_id AND a.subscription_id < b.subscription_id
 AND a.start_date <= a.end_date AND b.start_date <= b.end_date
 AND a.start_date <= b.end_date AND b.start_date <= a.end_date
