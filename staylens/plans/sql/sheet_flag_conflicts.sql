WITH
-- @common
r AS (
  SELECT * FROM property_sheet
  WHERE row_no > (SELECT min(row_no) FROM property_sheet) AND property_code IS NOT NULL
)
SELECT property_code, count(*) AS rows,
       list_sort(list_distinct(list(flag) FILTER (WHERE flag IS NOT NULL))) AS flags,
       bool_or(flag IS NULL) AS has_missing, coalesce(bool_or(flag = '0'), false) AS cleared
FROM r GROUP BY property_code
HAVING count(DISTINCT flag) + CASE WHEN bool_or(flag IS NULL) THEN 1 ELSE 0 END >= 2
