WITH
-- @common
_ AS (SELECT 1)
SELECT s.subscription_id, s.hotel_id, s.revenue_percentage,
       CASE WHEN NOT EXISTS (SELECT 1 FROM offers o WHERE o.hotel_id = s.hotel_id) THEN 'no_offer'
            WHEN s.revenue_percentage IS NULL THEN 'null_percentage' ELSE 'rate_mismatch' END AS reason
FROM act s JOIN live l ON l.hotel_id = s.hotel_id
WHERE s.subscription_id NOT IN (SELECT subscription_id FROM matched)
