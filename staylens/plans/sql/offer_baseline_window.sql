WITH latest AS (
  SELECT hotel_id, CAST(take_rate_increase AS DECIMAL(18,12)) AS rate_key,
         CAST(max(computed_at) + INTERVAL 330 MINUTE AS DATE) AS computed_on
  FROM offer_runs GROUP BY ALL
)
SELECT DISTINCT o.hotel_id, CAST(o.take_rate_increase AS DECIMAL(18,12)) AS rate_key, l.computed_on,
       CAST(l.computed_on - INTERVAL 7 DAY AS DATE) AS baseline_start,
       CAST(l.computed_on - INTERVAL 1 DAY AS DATE) AS baseline_end
FROM offers o LEFT JOIN latest l
  ON l.hotel_id = o.hotel_id AND l.rate_key = CAST(o.take_rate_increase AS DECIMAL(18,12))
