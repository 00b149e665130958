WITH
-- @common
_ AS (SELECT 1)
SELECT CAST((created_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE) AS booked_on, source,
       count(DISTINCT id) AS bookings, count(*) FILTER (WHERE status = 3) AS cancelled
FROM bk GROUP BY 1, 2
