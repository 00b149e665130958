WITH
-- @common
_ AS (SELECT 1)
SELECT b.hotel_id, c.date, sum(CAST(b.net AS DOUBLE) / b.nights) AS rev
FROM counted b JOIN cal_all c ON c.date >= b.checkin AND c.date < b.checkout
WHERE b.hotel_id IN (SELECT hotel_id FROM geo_hotels)
GROUP BY b.hotel_id, c.date
