-- Messages, redeliveries, undecodable payloads and devices per channel and UTC day of receipt.
WITH raw AS (
  SELECT channel, (received_at AT TIME ZONE 'UTC')::DATE AS day, count(*) AS n FROM device_messages GROUP BY 1, 2
),
once AS (
  SELECT channel, day, pj, pj IS NOT NULL AS obj FROM (
    SELECT channel, (received_at AT TIME ZONE 'UTC')::DATE AS day,
           CASE WHEN coalesce(json_valid(payload), false) AND json_type(payload) = 'OBJECT' THEN payload END AS pj
    FROM (SELECT DISTINCT ON (msg_id) * FROM device_messages))
),
agg AS (
  SELECT channel, day, count(*) AS messages, count(*) FILTER (WHERE NOT obj) AS bad_json,
         count(DISTINCT CASE WHEN obj THEN coalesce(nullif(pj->>'pileCode', ''), nullif(pj->>'chargingPileNum', '')) END) AS devices
  FROM once GROUP BY 1, 2
)
SELECT a.channel, a.day, a.messages::BIGINT AS messages, (r.n - a.messages)::BIGINT AS redelivered,
       a.bad_json::BIGINT AS bad_json, a.devices::BIGINT AS devices
FROM agg a JOIN raw r USING (channel, day)
