-- Remarks with eval(...) spans, quoted javascript: fragments and "script" removed, then entity-escaped.
WITH s1 AS (
  SELECT record_id,
         replace(regexp_replace(regexp_replace(remark, 'eval\([^\n]*\)', '', 'g'),
                                '["''] *javascript:[^\n]*["'']', '""', 'g'), 'script', '') AS r
  FROM form_records
)
SELECT record_id,
       replace(replace(replace(replace(replace(replace(replace(r, '&', '&amp;'), '<', '&lt;'), '>', '&gt;'),
               '"', '&quot;'), '''', '&#39;'), '(', '&#40;'), ')', '&#41;') AS remark_safe
FROM s1
