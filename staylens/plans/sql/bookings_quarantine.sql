WITH
-- @common
_ AS (SELECT 1)
SELECT id, hotel_id, CASE
    WHEN hotel_id IS NULL THEN 'missing_hotel'
    WHEN hotel_id NOT IN (SELECT id FROM hotels) THEN 'unknown_hotel'
    WHEN checkin IS NULL OR checkout IS NULL THEN 'missing_dates'
    WHEN checkout < checkin THEN 'reversed_stay'
    WHEN selling_amount IS NULL AND amount IS NULL THEN 'missing_amount' END AS reason
FROM bk
WHERE hotel_id IS NULL OR hotel_id NOT IN (SELECT id FROM hotels) OR checkin IS NULL OR checkout IS NULL
   OR checkout < checkin OR (selling_amount IS NULL AND amount IS NULL)
