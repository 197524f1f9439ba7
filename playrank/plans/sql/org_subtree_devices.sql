-- Distinct stations and their devices in each node's subtree.
WITH RECURSIVE links AS (
  SELECT id, parent_id AS parent FROM org_nodes
  WHERE coalesce(parent_id, '') <> '' AND parent_id IN (SELECT id FROM org_nodes)
),
walk(id, ancestor, distance, path) AS (
  SELECT id, id, 0, [id] FROM org_nodes
  UNION ALL
  SELECT w.id, l.parent, w.distance + 1, list_append(w.path, l.parent)
  FROM walk w JOIN links l ON l.id = w.ancestor
  WHERE NOT list_contains(w.path, l.parent)
),
placed AS (
  SELECT w.ancestor AS node, s.station_id FROM walk w JOIN stations s ON w.id = 'ORG-' || s.station_id
),
per_station AS (SELECT station_id, count(*) AS n FROM devices WHERE station_id IS NOT NULL GROUP BY 1),
totals AS (
  SELECT node, count(DISTINCT p.station_id) AS stations, sum(coalesce(ps.n, 0)) AS devices
  FROM placed p LEFT JOIN per_station ps USING (station_id) GROUP BY node
)
SELECT n.id, coalesce(t.stations, 0)::BIGINT AS stations, coalesce(t.devices, 0)::BIGINT AS devices
FROM org_nodes n LEFT JOIN totals t ON t.node = n.id
