-- The live roll-up ends at the batch roll-up over every device's latest state.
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
latest AS (
  SELECT device, status, soc, event_time, msg_id FROM (
    SELECT *, row_number() OVER (PARTITION BY device ORDER BY event_time DESC, msg_id DESC) AS rn FROM ev) WHERE rn = 1
),
placed AS (SELECT l.*, d.station_id FROM latest l JOIN devices d ON d.device_code = l.device),
counts AS (
  SELECT s.station_id,
         count(p.device) FILTER (WHERE p.status = 1)::BIGINT AS faults,
         count(p.device) FILTER (WHERE p.status = 2)::BIGINT AS free,
         count(p.device) FILTER (WHERE p.status = 3)::BIGINT AS charging,
         count(p.device) FILTER (WHERE p.status = 4)::BIGINT AS offline,
         count(p.device)::BIGINT AS total
  FROM stations s LEFT JOIN placed p ON p.station_id = s.station_id GROUP BY s.station_id
),
levels AS (
  SELECT station_id, total, faults,
         CASE WHEN total > 0 THEN faults::DOUBLE / total END AS fault_rate,
         (CASE WHEN total = 0 THEN NULL WHEN faults = 0 THEN 0 WHEN faults::DOUBLE / total >= 0.5 THEN 2 ELSE 1 END)::INTEGER AS level
  FROM counts
),
regions AS (
  SELECT station_id, 'province' AS level, province_code AS code FROM stations
  UNION ALL SELECT station_id, 'city', city_code FROM stations
  UNION ALL SELECT station_id, 'district', district_code FROM stations WHERE coalesce(district_code, '') <> ''
)
SELECT r.level, r.code, sum(c.total)::BIGINT AS devices, sum(c.faults)::BIGINT AS faulty, sum(c.offline)::BIGINT AS offline,
       count(*)::BIGINT AS stations, count(*) FILTER (WHERE l.level = 1)::BIGINT AS general_alarms,
       count(*) FILTER (WHERE l.level = 2)::BIGINT AS critical_alarms
FROM regions r JOIN counts c USING (station_id) JOIN levels l USING (station_id)
GROUP BY 1, 2
