-- Per text column: rows, null-or-empty values and overlapping occurrences of "oo".
WITH cols AS (
  SELECT u.column_name, u.v FROM form_records
  UNPIVOT INCLUDE NULLS (v FOR column_name IN (contact_name, phone, postcode, mobile, email_text, birth_date,
                                                ticket_range, amount_total, amount_a, amount_b, amount_c, remark, submitted)) u
)
SELECT column_name, count(*)::BIGINT AS "rows",
       count(*) FILTER (WHERE v IS NULL OR v = '')::BIGINT AS null_or_empty,
       coalesce(sum(CASE WHEN v IS NULL THEN 0 ELSE len(list_filter(range(1, length(v)), lambda i: substr(v, i, 2) = 'oo')) END), 0)::BIGINT AS term_hits
FROM cols GROUP BY 1
