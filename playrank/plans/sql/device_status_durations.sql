-- Time from each valid status event to the device's next one, split at UTC midnights.
WITH m AS (SELECT DISTINCT ON (msg_id) * FROM device_messages WHERE channel = 'pile.status'),
j AS (
  SELECT msg_id, CASE WHEN coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT' THEN payload END AS pj FROM m
),
ev AS (
  SELECT msg_id, pj->>'pileCode' AS device, (pj->>'runSta')::INTEGER AS status, (pj->>'time')::BIGINT AS ms
  FROM j
  WHERE pj IS NOT NULL AND json_type(pj, '$.pileCode') = 'VARCHAR' AND pj->>'pileCode' <> ''
    AND pj->>'runSta' IN ('0001', '0002', '0003', '0004', '0005') AND regexp_full_match(pj->>'time', '-?[0-9]+')
),
spans AS (
  SELECT device, status, ms AS a, lead(ms) OVER (PARTITION BY device ORDER BY ms, msg_id) AS b FROM ev
),
days AS (SELECT *, unnest(range(a // 86400000, (b - 1) // 86400000 + 1)) AS d FROM spans WHERE b > a)
SELECT device, DATE '1970-01-01' + d::INTEGER AS day, status,
       sum(least(b, (d + 1) * 86400000) - greatest(a, d * 86400000))::BIGINT AS millis
FROM days GROUP BY ALL
