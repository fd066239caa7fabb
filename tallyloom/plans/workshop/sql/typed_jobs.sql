WITH bare AS (
    SELECT DISTINCT job_id, workshop, brand, car_model, immobilized, towing_serial,
        TRY_CAST(regexp_extract(replace(regexp_replace(COLUMNS('_estimate$|_hours$'), '[€\pZ\t-\r\x85]', '', 'g'), ',',
            '.'),
            '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE),
        coalesce(TRY_CAST(regexp_extract(COLUMNS(['kms', 'repair_time', 'delay_days']),
            '^ *(-?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT), 0),
        TRY_CAST(regexp_extract(COLUMNS('(?:creation|appraisal|authorization|scheduled)_date'),
            '^\d{4}-\d\d-\d\d$') AS DATE),
        try_strptime(regexp_extract(COLUMNS(['start_date', 'end_date']), '^\d\d/\d\d/\d\d$'), '%d/%m/%y')::DATE
    FROM repair_jobs),
started AS (SELECT * REPLACE (coalesce(start_date, scheduled_date) AS start_date) FROM bare)
SELECT * REPLACE (
        coalesce(end_date, start_date + repair_time::INTEGER) AS end_date,
        CASE immobilized WHEN 'Sim' THEN 'Yes' WHEN 'Não' THEN 'No' ELSE immobilized END AS immobilized),
    DATE '1900-01-01' + towing_serial AS towing_date,
    parts_estimate + body_labour_estimate + paint_labour_estimate + paint_material_estimate + extra_material_estimate
        AS total_estimate
FROM started
