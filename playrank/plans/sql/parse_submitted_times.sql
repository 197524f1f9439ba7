-- Submission times parsed with the first matching layout, read as UTC.
WITH t AS (
  SELECT record_id, regexp_replace(submitted, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS s FROM form_records
),
p AS (
  SELECT record_id,
         CASE WHEN regexp_full_match(s, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(s, '%Y-%m-%d %H:%M:%S') END AS a,
         CASE WHEN regexp_full_match(s, '[0-9]{4}/[0-9]{2}/[0-9]{2}') THEN try_strptime(s, '%Y/%m/%d') END AS b,
         CASE WHEN regexp_full_match(s, '[0-9]{8}') THEN try_strptime(s, '%Y%m%d') END AS c
  FROM t
)
SELECT record_id, coalesce(a, b, c) AT TIME ZONE 'UTC' AS submitted_at,
       CASE WHEN a IS NOT NULL THEN 'yyyy-MM-dd HH:mm:ss' WHEN b IS NOT NULL THEN 'yyyy/MM/dd'
            WHEN c IS NOT NULL THEN 'yyyyMMdd' END AS layout
FROM p
