WITH cells AS (
    SELECT 'store_days' AS table_name, * FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM store_days) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'repair_jobs', * FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM repair_jobs) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bike_trips', * FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM bike_trips) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'telecom_customers', * FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM telecom_customers) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'bank_customers', * FROM (SELECT {'kind': typeof(COLUMNS(*)), 'text': COLUMNS(*)::VARCHAR}
        FROM bank_customers) UNPIVOT (cell FOR column_name IN (COLUMNS(*)))),
typed AS (
    SELECT table_name, column_name,
        CASE WHEN cell.kind = 'VARCHAR' THEN 'text' WHEN cell.kind IN ('DATE', 'TIMESTAMP') THEN 'time'
            ELSE 'number' END
            AS column_kind,
        CASE WHEN cell.kind <> 'DOUBLE' THEN cell.text WHEN cell.text LIKE '%nan' THEN NULL
             WHEN cell.text = '-0.0' THEN '0.0' ELSE cell.text END AS shown
    FROM cells)
SELECT table_name, column_name, column_kind, count(*) AS row_count, count(*) - count(shown) AS missing_count,
    count(DISTINCT shown) AS distinct_count,
    if(column_kind = 'text',
        count(*) FILTER (regexp_matches(shown, '^[\pZ\t-\r\x85]|[\pZ\t-\r\x85]($|[\pZ\t-\r\x85])')), NULL)
        AS untidy_count
FROM typed GROUP BY table_name, column_name, column_kind
