-- Registry after applying the pile changes in (changed_at, change_id) order.
WITH c AS (
  SELECT DISTINCT ON (change_id) change_id, entity_key AS key, lower(op) AS op, changed_at,
         CASE WHEN coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT' THEN payload END AS p
  FROM registry_changes WHERE entity = 'pile' AND lower(op) IN ('add', 'edit', 'delete')
),
r AS (
  SELECT key, op, changed_at, change_id, p FROM (
    SELECT *, row_number() OVER (PARTITION BY key ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM c WHERE op <> 'edit') WHERE rn = 1
),
e AS (
  SELECT c.key, c.changed_at, c.change_id, c.p FROM c LEFT JOIN r ON r.key = c.key
  WHERE c.op = 'edit' AND (r.key IS NULL OR c.changed_at > r.changed_at
                           OR (c.changed_at = r.changed_at AND c.change_id > r.change_id))
),
e_name AS (
  SELECT key, v FROM (
    SELECT key, p->>'name' AS v, row_number() OVER (PARTITION BY key ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM e WHERE coalesce(p->>'name', '') <> '') WHERE rn = 1
),
e_station_id AS (
  SELECT key, v FROM (
    SELECT key, p->>'station_id' AS v, row_number() OVER (PARTITION BY key ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM e WHERE coalesce(p->>'station_id', '') <> '') WHERE rn = 1
),
e_cap AS (
  SELECT key, v FROM (
    SELECT key, p->>'cap' AS v, row_number() OVER (PARTITION BY key ORDER BY changed_at DESC, change_id DESC) AS rn
    FROM e WHERE coalesce(p->>'cap', '') <> '') WHERE rn = 1
),
b AS (SELECT device_code AS key, name, station_id, cap, equip_cate FROM devices),
k AS (SELECT key FROM b UNION SELECT key FROM r)
SELECT k.key AS device_code,
       coalesce(e_name.v, CASE WHEN r.op = 'add' THEN r.p->>'name' ELSE b.name END) AS name,
       coalesce(e_station_id.v, CASE WHEN r.op = 'add' THEN r.p->>'station_id' ELSE b.station_id END) AS station_id,
       CASE WHEN r.op = 'add' THEN NULL ELSE b.equip_cate END AS equip_cate,
       coalesce(try_cast(e_cap.v AS DOUBLE), CASE WHEN r.op = 'add' THEN try_cast(r.p->>'cap' AS DOUBLE) ELSE b.cap END) AS cap
FROM k LEFT JOIN b ON b.key = k.key LEFT JOIN r ON r.key = k.key
LEFT JOIN e_name ON e_name.key = k.key
LEFT JOIN e_station_id ON e_station_id.key = k.key
LEFT JOIN e_cap ON e_cap.key = k.key
WHERE CASE WHEN r.op = 'delete' THEN false WHEN r.op = 'add' THEN true ELSE b.key IS NOT NULL END
