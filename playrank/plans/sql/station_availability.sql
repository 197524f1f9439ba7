-- Observed device time per station and UTC month, from spans between events cut at moves and month ends.
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM device_messages WHERE channel = 'pile.status'),
j AS (
  SELECT msg_id, received_at, pj, pj IS NOT NULL AS obj
  FROM (SELECT *, CASE WHEN coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT' THEN payload END AS pj FROM m)
),
f AS (
  SELECT msg_id, received_at, obj,
         pj->>'pileCode' AS device,
         pj->>'runSta' AS run_sta,
         pj->>'soc' AS soc_t,
         pj->>'time' AS time_t
  FROM j
),
ev AS (
  SELECT msg_id, device,
         CASE run_sta WHEN '0001' THEN 1 WHEN '0002' THEN 2 WHEN '0003' THEN 3 WHEN '0004' THEN 4 WHEN '0005' THEN 5 END::INTEGER AS status,
         CASE WHEN regexp_full_match(soc_t, '[0-9]+') THEN try_cast(soc_t AS INTEGER) END AS soc,
         epoch_ms(time_t::BIGINT) AT TIME ZONE 'UTC' AS event_time, received_at
  FROM f
  WHERE obj AND coalesce(device, '') <> '' AND run_sta IN ('0001', '0002', '0003', '0004', '0005')
    AND regexp_full_match(time_t, '-?[0-9]+')
),
c AS (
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
),
spans AS (
  SELECT device, status, event_time AS b, lead(event_time) OVER (PARTITION BY device ORDER BY event_time, msg_id) AS e FROM ev
),
months AS (
  SELECT x AT TIME ZONE 'UTC' AS mb, (x + INTERVAL 1 MONTH) AT TIME ZONE 'UTC' AS me, strftime(x, '%Y-%m') AS month
  FROM (SELECT unnest(generate_series(date_trunc('month', min(event_time) AT TIME ZONE 'UTC'), max(event_time) AT TIME ZONE 'UTC', INTERVAL 1 MONTH)) AS x FROM ev)
),
cut AS (
  SELECT h.v AS station_id, month, status,
         epoch_us(least(e, coalesce(valid_to, e), me)) - epoch_us(greatest(b, coalesce(valid_from, b), mb)) AS us
  FROM spans JOIN h ON h.key = spans.device AND h.v IS NOT NULL JOIN months ON b < me AND e > mb
  WHERE e > b
)
SELECT station_id, month, sum(us) / 1e6 AS observed_seconds, coalesce(sum(us) FILTER (status = 1), 0) / sum(us) AS fault_rate,
       coalesce(sum(us) FILTER (status = 4), 0) / sum(us) AS offline_rate
FROM cut WHERE us > 0 GROUP BY ALL
