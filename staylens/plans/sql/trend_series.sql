WITH
-- @common
_ AS (SELECT 1)
SELECT day, date, n, round_even(take_incr / 100000, 2) AS take_lakhs FROM daily
