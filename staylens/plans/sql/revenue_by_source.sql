WITH
-- @common
_ AS (SELECT 1)
SELECT b.hotel_id, cal.date, b.source, count(DISTINCT b.id) AS bookings,
       sum(CAST(b.net AS DOUBLE) / b.nights) AS rev
FROM counted b JOIN cal ON cal.date >= b.checkin AND cal.date < b.checkout
WHERE b.hotel_id IN (SELECT hotel_id FROM geo_hotels)
GROUP BY b.hotel_id, cal.date, b.source
