-- uses: tidy_sales
WITH tidy AS (
    SELECT store_id, holiday_date,
        regexp_replace(regexp_replace(regexp_replace(COLUMNS(['store', 'description', 'status']),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '[\pZ\t-\r\x85]{2,}', ' ', 'g'),
        '[\pZ\t-\r\x85]*-[\pZ\t-\r\x85]*', '-', 'g')
    FROM store_holidays),
moved AS (
    SELECT * REPLACE (CASE WHEN description = 'Corpo de Deus' THEN CASE year(holiday_date)
            WHEN 2020 THEN DATE '2020-06-11' WHEN 2021 THEN DATE '2021-06-03' WHEN 2022 THEN DATE '2022-06-16'
            WHEN 2023 THEN DATE '2023-06-08' WHEN 2024 THEN DATE '2024-05-30' END
        ELSE holiday_date END AS holiday_date)
    FROM tidy),
repaired AS (
    SELECT store_id, store, holiday_date,
        CASE WHEN holiday_date::VARCHAR SIMILAR TO '202[0-4]-06-24' THEN 'Dia de São João'
             WHEN holiday_date::VARCHAR SIMILAR TO '202[0-4]-06-13' THEN 'Dia de Santo António'
             WHEN description = 'Dia de Ano Novo' THEN 'Ano Novo'
             WHEN description = 'Dia de natal' THEN 'Natal'
             WHEN description = 'Pascoa' THEN 'Páscoa'
             ELSE description END AS description,
        CASE WHEN strftime(holiday_date, '%m-%d') NOT IN ('01-01', '12-25') THEN lower(status)
             WHEN EXISTS (FROM tidy_sales s WHERE s.store = moved.store AND s.sale_date = moved.holiday_date)
             THEN 'aberto' ELSE 'fechado' END AS status
    FROM moved)
SELECT *, if(description IN ('Sexta-Feira Santa', 'Páscoa', 'Carnaval', 'Corpo de Deus'), 'não', 'sim') AS is_fixed
FROM repaired WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY store_id, store, holiday_date ORDER BY description, status) = 1
