WITH
-- @common
_ AS (SELECT 1)
SELECT status, count(*) AS subscriptions, count(DISTINCT hotel_id) AS hotels,
       coalesce(status = 'active', false) AS counted_active,
       lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) AS normalized
FROM subscriptions GROUP BY status
