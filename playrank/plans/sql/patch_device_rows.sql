-- Devices with each key's latest pile edit applied where a field is present and non-empty.
WITH e AS (
  SELECT DISTINCT ON (change_id) * FROM registry_changes WHERE entity = 'pile' AND lower(op) = 'edit'
),
latest AS (
  SELECT entity_key, CASE WHEN json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS p
  FROM (SELECT *, row_number() OVER (PARTITION BY entity_key ORDER BY changed_at DESC, change_id DESC) AS rn FROM e)
  WHERE rn = 1
)
SELECT d.device_code,
       CASE WHEN coalesce(l.p->>'name', '') <> '' THEN l.p->>'name' ELSE d.name END AS name,
       CASE WHEN coalesce(l.p->>'station_id', '') <> '' THEN l.p->>'station_id' ELSE d.station_id END AS station_id,
       CASE WHEN coalesce(l.p->>'cap', '') <> '' THEN try_cast(l.p->>'cap' AS DOUBLE) ELSE d.cap END AS cap,
       l.entity_key IS NOT NULL AS patched
FROM devices d LEFT JOIN latest l ON l.entity_key = d.device_code
