WITH
-- @common
h AS (
  SELECT DATE '2018-09-30' AS as_of,
         count(*) FILTER (WHERE date = DATE '2018-09-30') AS live_count,
         CASE WHEN count(take_incr) < count(*) THEN NULL ELSE coalesce(sum(take_incr), 0) END AS total_take
  FROM sub_days
)
SELECT as_of, live_count, total_take, round_even(total_take / 100000, 2) AS take_lakhs,
       '[' || strftime(as_of, '%b-%d') || '] Boost Visibility [' || live_count || ' live][Rs. '
       || coalesce(rtrim(rtrim(printf('%.2f', round_even(total_take / 100000, 2)), '0'), '.'), 'NA')
       || ' Lacs Take]' AS subject
FROM h
