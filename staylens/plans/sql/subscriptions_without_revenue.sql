WITH
-- @common
_ AS (SELECT 1)
SELECT DISTINCT subscription_id, hotel_id, start_date, end_date FROM matched
WHERE hotel_id NOT IN (SELECT hotel_id FROM attributed)
