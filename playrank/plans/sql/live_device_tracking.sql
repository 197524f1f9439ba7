-- Messages applied in msg_id order when newer than the kept state; counters over applied entries.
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
ordered AS (
  SELECT *, max(event_time) OVER (PARTITION BY device ORDER BY msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM ev
),
flagged AS (SELECT *, prior IS NULL OR event_time >= prior AS applied FROM ordered),
entries AS (
  SELECT *, lag(status) OVER (PARTITION BY device ORDER BY msg_id) AS prev FROM flagged WHERE applied
),
last AS (
  SELECT device, status, soc, event_time FROM (
    SELECT *, row_number() OVER (PARTITION BY device ORDER BY msg_id DESC) AS rn FROM entries) WHERE rn = 1
),
counts AS (
  SELECT device,
         count(*) FILTER (WHERE (prev IS NULL OR prev <> status) AND status = 1) AS faults,
         count(*) FILTER (WHERE (prev IS NULL OR prev <> status) AND status = 4) AS offlines,
         count(*) FILTER (WHERE (prev IS NULL OR prev <> status) AND status = 5) AS fulls
  FROM entries GROUP BY 1
),
totals AS (
  SELECT device, count(*) FILTER (WHERE applied) AS applied, count(*) FILTER (WHERE NOT applied) AS dropped FROM flagged GROUP BY 1
)
SELECT l.device, l.status, l.soc, l.event_time, t.applied::BIGINT AS applied, t.dropped::BIGINT AS dropped,
       c.faults::BIGINT AS faults, c.offlines::BIGINT AS offlines, c.fulls::BIGINT AS fulls
FROM last l JOIN totals t USING (device) JOIN counts c USING (device)
