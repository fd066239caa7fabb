WITH tidy AS (
    SELECT store_id, start_date, end_date,
        regexp_replace(regexp_replace(regexp_replace(COLUMNS(['store', 'description']),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '[\pZ\t-\r\x85]{2,}', ' ', 'g'),
        '[\pZ\t-\r\x85]*-[\pZ\t-\r\x85]*', '-', 'g')
    FROM store_events WHERE COLUMNS(*) IS NOT NULL),
distinct_events AS (
    SELECT DISTINCT * REPLACE (CASE description
        WHEN 'invent' THEN 'Inventário' WHEN 'vespera natal' THEN 'Véspera Natal' ELSE description END AS description)
    FROM tidy),
days AS (
    SELECT store_id, store, unnest(generate_series(start_date, end_date, INTERVAL 1 DAY))::DATE AS event_date
    FROM distinct_events)
SELECT *, count(*) AS event_count FROM days GROUP BY ALL
