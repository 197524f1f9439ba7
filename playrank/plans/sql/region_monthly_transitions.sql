-- Monthly entries summed per province, city and district.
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
lagged AS (
  SELECT *, lag(status) OVER (PARTITION BY device ORDER BY event_time, msg_id) AS prev_status,
         row_number() OVER (PARTITION BY device ORDER BY event_time, msg_id) = 1 AS first
  FROM ev
),
trans AS (
  SELECT device, strftime(event_time AT TIME ZONE 'UTC', '%Y-%m') AS month,
         count(*) FILTER (WHERE (first OR status <> prev_status) AND status = 1)::BIGINT AS faults,
         count(*) FILTER (WHERE (first OR status <> prev_status) AND status = 4)::BIGINT AS offlines,
         count(*) FILTER (WHERE (first OR status <> prev_status) AND status = 5)::BIGINT AS fulls
  FROM lagged GROUP BY 1, 2
),
regions AS (
  SELECT station_id, 'province' AS level, province_code AS code FROM stations
  UNION ALL SELECT station_id, 'city', city_code FROM stations
  UNION ALL SELECT station_id, 'district', district_code FROM stations WHERE coalesce(district_code, '') <> ''
)
SELECT t.month, r.level, r.code, sum(t.faults)::BIGINT AS faults, sum(t.offlines)::BIGINT AS offlines,
       sum(t.fulls)::BIGINT AS fulls, count(DISTINCT t.device)::BIGINT AS devices
FROM trans t JOIN devices d ON d.device_code = t.device JOIN regions r ON r.station_id = d.station_id
GROUP BY 1, 2, 3
