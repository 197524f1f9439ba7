-- Status messages per decoding outcome, in the order bad json, no device, bad status, no time.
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
)
SELECT CASE WHEN NOT obj THEN 'bad json'
            WHEN coalesce(device, '') = '' THEN 'no device'
            WHEN run_sta IS NULL OR run_sta NOT IN ('0001', '0002', '0003', '0004', '0005') THEN 'bad status'
            WHEN NOT coalesce(regexp_full_match(time_t, '-?[0-9]+'), false) THEN 'no time'
            ELSE 'ok' END AS reason,
       count(*)::BIGINT AS messages
FROM f GROUP BY 1
