WITH
-- @common
contracts_before AS (
  SELECT d.hotel_id FROM hotel_agreement_details d
  JOIN agreements a ON a.id = d.agreement_id JOIN hotels h ON h.id = d.hotel_id
  WHERE a.agreement_type IN (5, 6, 7) AND h.status = 2 AND h.id NOT IN (70, 5671, 9127)
    AND d.valid_from <= DATE '2018-07-01' AND d.valid_till >= DATE '2018-07-01'
),
cat_before AS (
  SELECT f.hotel_id, CASE WHEN f.is_frontier THEN 'Frontier'
    WHEN f.hotel_id IN (SELECT hotel_id FROM contracts_before) THEN 'Smart'
    WHEN f.is_oth THEN 'OTH' WHEN f.is_flagship THEN 'Flagship' ELSE 'Marketplace' END AS hotel_cat
  FROM flags f
)
SELECT c.hotel_id, c.property_code, b.hotel_cat AS cat_before, c.hotel_cat AS cat_after
FROM categories c JOIN cat_before b ON b.hotel_id = c.hotel_id WHERE b.hotel_cat <> c.hotel_cat
