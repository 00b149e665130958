WITH RECURSIVE
-- @common
links AS (
  SELECT DISTINCT a.hub_id AS x, b.hub_id AS y
  FROM cities a JOIN cities b ON a.name = b.name
  WHERE a.hub_id IN (SELECT id FROM hubs) AND b.hub_id IN (SELECT id FROM hubs)
),
reach AS (
  SELECT id AS x, id AS y FROM hubs
  UNION
  SELECT x, y FROM links
  UNION
  SELECT r.x, l.y FROM reach r JOIN links l ON l.x = r.y
),
grp AS (SELECT x AS hub_id, min(y) AS group_id FROM reach GROUP BY x)
SELECT h.id AS hub_id, h.name AS hub_name, g.group_id,
       (SELECT count(*) FROM grp g2 WHERE g2.group_id = g.group_id) AS group_size
FROM hubs h JOIN grp g ON g.hub_id = h.id
