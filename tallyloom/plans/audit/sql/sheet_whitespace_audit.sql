WITH cells AS (
    SELECT 'store_days' AS table_name, 'store' AS column_name, store AS shown FROM store_days
    UNION ALL
    SELECT 'stores', unnest(['store', 'section_name', 'city', 'region_name']),
        unnest([store, section_name, city, region_name]) FROM stores
    UNION ALL
    SELECT 'store_events', unnest(['store', 'description']), unnest([store, description]) FROM store_events
    UNION ALL
    SELECT 'store_holidays', unnest(['store', 'description', 'status', 'is_fixed']),
        unnest([store, description, status, is_fixed]) FROM store_holidays)
SELECT table_name, column_name,
    count(*) FILTER (regexp_matches(shown, '^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]($|[\pZ\t-\r\x85])')) AS untidy_count
FROM cells GROUP BY ALL
