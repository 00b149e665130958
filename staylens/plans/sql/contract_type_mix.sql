WITH
-- @common
p AS (SELECT DISTINCT hub, contract_type, hotel_id, agreement_id, contracted_rooms FROM contracts)
SELECT hub, contract_type, count(DISTINCT hotel_id) AS hotels, count(DISTINCT agreement_id) AS contracts,
       CAST(coalesce(sum(contracted_rooms), 0) AS BIGINT) AS rooms
FROM p GROUP BY hub, contract_type
