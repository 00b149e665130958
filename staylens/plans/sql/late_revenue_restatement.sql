WITH
-- @common
bk_then AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS rn FROM bookings
    WHERE updated_at < TIMESTAMPTZ '2018-08-01 00:00:00+00'
  ) WHERE rn = 1
),
nightly_then AS (
  SELECT b.hotel_id, cal.date,
         sum(CAST(coalesce(b.selling_amount, b.amount) - coalesce(b.discount, 0) AS DOUBLE)
             / datediff('day', b.checkin, b.checkout)) AS rev
  FROM bk_then b JOIN cal ON cal.date >= b.checkin AND cal.date < b.checkout
  WHERE b.status IN (1, 2) AND b.checkout > b.checkin
    AND b.hotel_id IN (SELECT hotel_id FROM geo_hotels)
  GROUP BY b.hotel_id, cal.date
)
SELECT coalesce(t.hotel_id, n.hotel_id) AS hotel_id, coalesce(t.date, n.date) AS date,
       t.rev AS rev_then, n.rev AS rev_now, coalesce(n.rev, 0) - coalesce(t.rev, 0) AS change
FROM nightly_then t FULL JOIN nightly n ON t.hotel_id = n.hotel_id AND t.date = n.date
WHERE t.hotel_id IS NULL OR n.hotel_id IS NULL
   OR (t.rev IS NULL) <> (n.rev IS NULL) OR abs(t.rev - n.rev) > 1e-6
