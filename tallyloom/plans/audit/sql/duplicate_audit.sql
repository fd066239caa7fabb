WITH all_rows AS (
    SELECT 'store_days' AS table_name, [*COLUMNS(*)] AS cells FROM (SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * EXCLUDE (revenue, price_rise, price_fall),
            if(isnan(COLUMNS('revenue|price_')), NULL, COLUMNS('revenue|price_')) FROM store_days))
    UNION ALL SELECT 'stores', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * REPLACE (if(isnan(productivity), NULL, productivity) AS productivity) FROM stores))
    UNION ALL SELECT 'store_events', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM store_events)
    UNION ALL SELECT 'store_holidays', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM store_holidays)
    UNION ALL SELECT 'repair_jobs', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM repair_jobs)
    UNION ALL SELECT 'bike_trips', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * REPLACE (if(isnan(birth_year), NULL, birth_year) AS birth_year) FROM bike_trips))
    UNION ALL SELECT 'bank_customers', [*COLUMNS(*)] FROM (SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT * EXCLUDE (balance, salary), if(isnan(COLUMNS('balance|salary')), NULL, COLUMNS('balance|salary'))
        FROM bank_customers)))
SELECT table_name, sum(copies)::BIGINT AS row_count, sum(copies - 1)::BIGINT AS duplicate_rows,
    count(*) FILTER (copies > 1) AS repeated_groups, max(copies) AS max_copies,
    sum(if(list_count(cells) < len(cells), copies, 0))::BIGINT AS incomplete_rows
FROM (SELECT *, count(*) AS copies FROM all_rows GROUP BY ALL) GROUP BY table_name
