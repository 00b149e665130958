WITH cleared AS (
  SELECT DISTINCT property_code FROM property_sheet
  WHERE row_no > (SELECT min(row_no) FROM property_sheet) AND flag = '0' AND property_code IS NOT NULL
),
lost AS (
  SELECT property_code AS sheet_code, regexp_replace(lower(property_code), '^\s+|\s+$', '', 'g') AS plain FROM cleared
  WHERE property_code NOT IN (SELECT property_code FROM hotels WHERE property_code IS NOT NULL)
),
near AS (
  SELECT l.sheet_code, h.id AS hotel_id, h.property_code,
         CAST(levenshtein(l.plain, regexp_replace(lower(h.property_code), '^\s+|\s+$', '', 'g')) AS INTEGER) AS distance
  FROM lost l JOIN hotels h ON h.property_code IS NOT NULL
  WHERE levenshtein(l.plain, regexp_replace(lower(h.property_code), '^\s+|\s+$', '', 'g')) <= 1
  QUALIFY distance = min(distance) OVER (PARTITION BY l.sheet_code)
)
SELECT l.sheet_code, n.hotel_id, n.property_code, n.distance,
       CASE WHEN n.hotel_id IS NOT NULL THEN n.property_code IN (SELECT property_code FROM cleared) END AS already_cleared
FROM lost l LEFT JOIN near n ON n.sheet_code = l.sheet_code
