-- Valid pile.status messages decoded into typed events.
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM device_messages WHERE channel = 'pile.status'),
j AS (
  SELECT msg_id, received_at, pj, pj IS NOT NULL AS obj
  FROM (SELECT *, CASE WHEN coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT' THEN payload END AS pj FROM m)
),
f AS (
  SELECT msg_id, received_at, obj, pj,
         pj->>'pileCode' AS device,
         pj->>'runSta' AS run_sta,
         pj->>'soc' AS soc_t,
         pj->>'time' AS time_t
  FROM j
),
ev AS (
  SELECT msg_id, device,
         CASE run_sta WHEN '0001' THEN 1 WHEN '0002' THEN 2 WHEN '0003' THEN 3 WHEN '0004' THEN 4 WHEN '0005' THEN 5 END::INTEGER AS status,
         CASE WHEN regexp_full_match(soc_t, '-?[0-9]+') THEN try_cast(soc_t AS INTEGER) END AS soc,
         epoch_ms(time_t::BIGINT) AT TIME ZONE 'UTC' AS event_time, received_at
  FROM f
  WHERE obj AND json_type(pj, '$.pileCode') = 'VARCHAR' AND device <> '' AND run_sta IN ('0001', '0002', '0003', '0004', '0005')
    AND regexp_full_match(time_t, '-?[0-9]+')
)
SELECT msg_id, device, status, soc, event_time, received_at FROM ev
