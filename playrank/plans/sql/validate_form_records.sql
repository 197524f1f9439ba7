-- Failed validation rules per record, in rule order.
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
)
SELECT record_id,
       list_filter([CASE WHEN f_phone THEN 'phone' END, CASE WHEN f_postcode THEN 'postcode' END,
                    CASE WHEN f_mobile THEN 'mobile' END, CASE WHEN f_email THEN 'email' END,
                    CASE WHEN f_birth_date THEN 'birth_date' END, CASE WHEN f_amount THEN 'amount' END,
                    CASE WHEN f_ticket THEN 'ticket' END, CASE WHEN f_name_width THEN 'name_width' END],
                   lambda x: x IS NOT NULL) AS failed,
       NOT (f_phone OR f_postcode OR f_mobile OR f_email OR f_birth_date OR f_amount OR f_ticket OR f_name_width) AS valid
FROM f
