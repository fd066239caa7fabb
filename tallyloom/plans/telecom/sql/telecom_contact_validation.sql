SELECT customer_id, coalesce(regexp_full_match(phone, '((\+|00)?351)?[29][0-9]{8}'), false) AS phone_valid,
    if(phone_valid, right(phone, 9), NULL) AS national_number,
    CASE WHEN regexp_full_match(member_no, '[0-9]{5}') THEN 'adult'
         WHEN regexp_full_match(member_no, '[0-9]{5}-i') THEN 'child' ELSE 'invalid' END AS member_kind,
    if(regexp_full_match(member_no, '0+[1-9][0-9]*'), ltrim(member_no, '0'), NULL) AS member_digits
FROM telecom_customers
