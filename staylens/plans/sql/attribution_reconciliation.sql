WITH
-- @common
w AS (
  SELECT sd.subscription_id, sd.hotel_id, sum(sd.rev) AS window_rev
  FROM sub_days sd JOIN act s ON s.subscription_id = sd.subscription_id GROUP BY 1, 2
)
SELECT w.subscription_id, w.hotel_id, w.window_rev, a.rev AS attributed_rev,
       w.window_rev - coalesce(a.rev, 0) AS gap
FROM w LEFT JOIN attributed a ON a.subscription_id = w.subscription_id
