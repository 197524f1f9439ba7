-- Every node with itself and its ancestors, stopping at a missing parent or a repeated node.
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
)
SELECT id, ancestor, distance::INTEGER AS distance FROM walk
