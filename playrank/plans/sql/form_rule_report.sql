-- Records checked and records failing each validation rule.
WITH f AS (
  SELECT *,
    NOT coalesce(regexp_full_match(phone, '[0-9-]+'), false) AS f_phone,
    NOT coalesce(regexp_full_match(postcode, '[1-9][0-9]{5}'), false) AS f_postcode,
    NOT coalesce(regexp_full_match(mobile, '1[358][0-9]{9}'), false) AS f_mobile,
    NOT coalesce(regexp_matches(email_text, '\w+([-+.]\w+)*@\w+([-.]\w+)*\.\w+'), false) AS f_email,
    NOT coalesce(regexp_full_match(birth_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(birth_date, '%Y-%m-%d') IS NOT NULL, false) AS f_birth_date,
    NOT coalesce(regexp_full_match(amount_total, '[+-]?[0-9]+(\.[0-9]+)?'), false) AS f_amount,
    NOT coalesce(regexp_full_match(ticket_range, '[0-9]{10}(-[0-9]{1,5})?')
        AND (NOT contains(ticket_range, '-')
             OR try_cast(split_part(ticket_range, '-', 2) AS INTEGER)
                > try_cast(right(split_part(ticket_range, '-', 1), length(split_part(ticket_range, '-', 2))) AS INTEGER)), false) AS f_ticket,
    NOT coalesce(length(contact_name) + length(regexp_replace(contact_name, '[\x00-\xff]', '', 'g'))
                 + 2 * length(regexp_replace(contact_name, '[\x{0}-\x{FFFF}]', '', 'g')) <= 40, true) AS f_name_width
  FROM form_records
),
n AS (SELECT count(*) AS c FROM f)
SELECT rule, (SELECT c FROM n)::BIGINT AS checked, failed::BIGINT AS failed FROM (
  SELECT 'phone' AS rule, count(*) FILTER (WHERE f_phone) AS failed FROM f
  UNION ALL SELECT 'postcode', count(*) FILTER (WHERE f_postcode) FROM f
  UNION ALL SELECT 'mobile', count(*) FILTER (WHERE f_mobile) FROM f
  UNION ALL SELECT 'email', count(*) FILTER (WHERE f_email) FROM f
  UNION ALL SELECT 'birth_date', count(*) FILTER (WHERE f_birth_date) FROM f
  UNION ALL SELECT 'amount', count(*) FILTER (WHERE f_amount) FROM f
  UNION ALL SELECT 'ticket', count(*) FILTER (WHERE f_ticket) FROM f
  UNION ALL SELECT 'name_width', count(*) FILTER (WHERE f_name_width) FROM f
)
