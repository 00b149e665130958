WITH
-- @common
_ AS (SELECT 1)
SELECT b.id, b.hotel_id, b.status, b.source, b.checkin, b.checkout,
       CAST(datediff('day', b.checkin, b.checkout) AS INTEGER) AS nights,
       coalesce(b.selling_amount, b.amount) - coalesce(b.discount, 0) AS net_value,
       CAST((b.created_at AT TIME ZONE 'UTC') + INTERVAL 330 MINUTE AS DATE) AS booked_on,
       ci.name AS city_name, hb.name AS hub_name
FROM bk b LEFT JOIN hotels h ON h.id = b.hotel_id LEFT JOIN clusters c ON c.id = h.cluster_id
LEFT JOIN cities ci ON ci.id = c.city_id LEFT JOIN hubs hb ON hb.id = ci.hub_id
