WITH
-- @common
per_day AS (
  SELECT cal.date, count(sd.subscription_id) AS rows_, sum(sd.take_incr) AS take_,
         count(sd.subscription_id) - count(sd.take_incr) AS nulls_
  FROM cal LEFT JOIN sub_days sd ON sd.date = cal.date GROUP BY cal.date
),
h AS (
  SELECT p.date AS as_of, p.rows_ AS live_count,
         (SELECT CASE WHEN sum(q.nulls_) > 0 THEN NULL ELSE coalesce(sum(q.take_), 0) END
          FROM per_day q WHERE q.date <= p.date) AS total_take
  FROM per_day p
)
SELECT as_of, live_count, total_take, round_even(total_take / 100000, 2) AS take_lakhs,
       '[' || strftime(as_of, '%b-%d') || '] Boost Visibility [' || live_count || ' live][Rs. '
       || coalesce(rtrim(rtrim(printf('%.2f', round_even(total_take / 100000, 2)), '0'), '.'), 'NA')
       || ' Lacs Take]' AS subject
FROM h
