SELECT *, if(md5('42:' || customer_id) < '4ccd', 'test', 'train') AS split FROM bank_customers
WHERE COLUMNS(*) IS NOT NULL AND NOT isnan(balance) AND NOT isnan(salary)
