WITH
-- @common
_ AS (SELECT 1)
SELECT hotel_id, CAST(date_trunc('month', date) AS DATE) AS month, count(*) AS nights, sum(rev) AS rev
FROM nightly GROUP BY 1, 2
