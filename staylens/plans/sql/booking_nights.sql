WITH
-- @common
_ AS (SELECT 1)
SELECT b.id AS booking_id, b.hotel_id, c.date, CAST(b.nights AS INTEGER) AS nights,
       CAST(b.net AS DOUBLE) / b.nights AS nightly_rev
FROM counted b JOIN cal_all c ON c.date >= b.checkin AND c.date < b.checkout
