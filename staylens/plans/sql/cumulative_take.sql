WITH
-- @common
_ AS (SELECT 1)
SELECT d1.day, d1.date, d1.take_incr,
       (SELECT CASE WHEN count(d2.take_incr) < count(*) THEN NULL ELSE sum(d2.take_incr) END
        FROM daily d2 WHERE d2.day <= d1.day) AS cumulative_take
FROM daily d1
