WITH
-- @common
_ AS (SELECT 1)
SELECT 'hubs' AS table_name, count(*) AS row_count FROM hubs
UNION ALL SELECT 'cities', count(*) FROM cities
UNION ALL SELECT 'clusters', count(*) FROM clusters
UNION ALL SELECT 'enums', count(*) FROM enums
UNION ALL SELECT 'hotels', count(*) FROM hotels
UNION ALL SELECT 'agreements', count(*) FROM agreements
UNION ALL SELECT 'hotel_agreement_details', count(*) FROM hotel_agreement_details
UNION ALL SELECT 'taggings', count(*) FROM taggings
UNION ALL SELECT 'bookings', count(*) FROM bookings
UNION ALL SELECT 'subscriptions', count(*) FROM subscriptions
UNION ALL SELECT 'offers', count(*) FROM offers
UNION ALL SELECT 'property_sheet', count(*) FROM property_sheet
