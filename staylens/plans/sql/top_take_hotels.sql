WITH
-- @common
per AS (
  SELECT hotel_id, max(city_name) AS city_name, coalesce(sum(take_incr), 0) AS take, sum(rev) AS rev
  FROM sub_days GROUP BY hotel_id
)
SELECT CAST(rn AS INTEGER) AS rank, hotel_id, city_name, take, rev FROM (
  SELECT *, row_number() OVER (ORDER BY take DESC, hotel_id ASC) AS rn FROM per
) WHERE rn <= 10
