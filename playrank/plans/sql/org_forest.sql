-- Nodes reachable from a root with root, depth, path and children ordered by position then id.
WITH RECURSIVE links AS (
  SELECT id, parent_id AS parent FROM org_nodes
  WHERE coalesce(parent_id, '') <> '' AND parent_id IN (SELECT id FROM org_nodes)
),
roots AS (SELECT id FROM org_nodes WHERE id NOT IN (SELECT id FROM links)),
f(id, root, depth, path) AS (
  SELECT id, id, 0, [id] FROM roots
  UNION ALL
  SELECT l.id, f.root, f.depth + 1, list_append(f.path, l.id) FROM f JOIN links l ON l.parent = f.id
),
kids AS (
  SELECT l.parent AS id, list(l.id ORDER BY n.position ASC NULLS LAST, l.id ASC) AS children
  FROM links l JOIN org_nodes n ON n.id = l.id GROUP BY 1
)
SELECT f.id, f.root, f.depth::INTEGER AS depth, f.path, coalesce(k.children, []::VARCHAR[]) AS children
FROM f LEFT JOIN kids k USING (id)
