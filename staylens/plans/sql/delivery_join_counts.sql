WITH
-- @common
_ AS (SELECT 1)
SELECT 'active_subscriptions' AS stage, count(*) AS row_count FROM act
UNION ALL SELECT 'active_live', count(*) FROM act WHERE hotel_id IN (SELECT hotel_id FROM live)
UNION ALL SELECT 'matched_offers', count(*) FROM matched
UNION ALL SELECT 'attributed_revenue', count(*) FROM attributed
UNION ALL SELECT 'delivery_analysis', count(*) FROM analysis
UNION ALL SELECT 'delivery_status_non_null', count(*) FROM analysis WHERE delivery_status IS NOT NULL
