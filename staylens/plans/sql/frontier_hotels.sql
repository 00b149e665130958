WITH
-- @common
_ AS (SELECT 1)
SELECT l.hotel_id, l.property_code, l.city_name, count(*) AS tag_count, min(t.created_at) AS first_tagged_at
FROM live l JOIN taggings t ON t.taggable_id = l.hotel_id AND t.tag_name = 'frontier_communication'
GROUP BY l.hotel_id, l.property_code, l.city_name
