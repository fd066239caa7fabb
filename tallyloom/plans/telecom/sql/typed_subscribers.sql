SELECT * REPLACE (TRY_CAST(regexp_extract(total_charges, '^ *(-?[0-9]+(\.[0-9]+)?) *$', 1) AS DOUBLE) AS total_charges)
FROM telecom_customers
