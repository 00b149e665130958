WITH
-- @common
g AS (
  SELECT hotel_id, agreement_id, valid_from, valid_till, count(*) AS copies
  FROM hotel_agreement_details GROUP BY ALL
),
r AS (
  SELECT *, CASE
      WHEN hotel_id NOT IN (SELECT id FROM hotels) THEN 'unknown_hotel'
      WHEN agreement_id NOT IN (SELECT id FROM agreements) THEN 'unknown_agreement'
      WHEN valid_from IS NULL OR valid_till IS NULL THEN 'missing_bound'
      WHEN valid_till < valid_from THEN 'reversed'
      WHEN copies > 1 THEN 'repeated' END AS reason
  FROM g
)
SELECT * FROM r WHERE reason IS NOT NULL
