-- Stretches in which a device had one non-null station, through the pile changes in order.
WITH c AS (
  SELECT DISTINCT ON (change_id) change_id, entity_key AS key, lower(op) AS op, changed_at,
         CASE WHEN coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT' THEN payload END ->> 'station_id' AS v
  FROM registry_changes WHERE entity = 'pile' AND lower(op) IN ('add', 'edit', 'delete')
),
l AS (
  SELECT key, changed_at, change_id, CASE WHEN op <> 'edit' THEN op END AS reset,
         CASE WHEN op <> 'edit' OR coalesce(v, '') <> '' THEN {'v': v} END AS put FROM c
  UNION ALL SELECT device_code, NULL, NULL, 'add', {'v': station_id} FROM devices
),
s AS (
  SELECT key, changed_at, change_id,
         CASE WHEN last_value(reset IGNORE NULLS) OVER w = 'add' THEN (last_value(put IGNORE NULLS) OVER w).v END AS v
  FROM l WINDOW w AS (PARTITION BY key ORDER BY changed_at NULLS FIRST, change_id NULLS FIRST ROWS UNBOUNDED PRECEDING)
),
g AS (SELECT * FROM s QUALIFY row_number() OVER (PARTITION BY key, changed_at ORDER BY change_id DESC NULLS LAST) = 1),
p AS (
  SELECT *, lag(v) OVER w AS before, row_number() OVER w AS n FROM g WINDOW w AS (PARTITION BY key ORDER BY changed_at NULLS FIRST)
),
h AS (
  SELECT key, v, changed_at AS valid_from, lead(changed_at) OVER (PARTITION BY key ORDER BY changed_at NULLS FIRST) AS valid_to
  FROM p WHERE n = 1 OR v IS DISTINCT FROM before
)
SELECT key AS device_code, row_number() OVER (PARTITION BY key ORDER BY valid_from NULLS FIRST)::INTEGER AS period, v AS station_id,
       valid_from, valid_to
FROM h WHERE v IS NOT NULL
