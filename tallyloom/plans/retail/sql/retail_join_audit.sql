WITH with_stores AS (
    SELECT d.store, sale_date, store_id FROM store_days d LEFT JOIN stores USING (section_id, store)),
with_events AS (
    SELECT d.* FROM with_stores d
    LEFT JOIN store_events e ON e.store_id = d.store_id AND e.store = d.store AND start_date = sale_date),
entering AS (
    SELECT 'stores' AS step,
        (SELECT count(*) FROM stores s WHERE s.section_id = d.section_id AND s.store = d.store) AS matches
    FROM store_days d
    UNION ALL
    SELECT 'events', (SELECT count(*) FROM store_events e
        WHERE e.store_id = d.store_id AND e.store = d.store AND start_date = sale_date)
    FROM with_stores d
    UNION ALL
    SELECT 'holidays', (SELECT count(*) FROM store_holidays h
        WHERE h.store_id = d.store_id AND h.store = d.store AND holiday_date = sale_date)
    FROM with_events d)
SELECT step, count(*) AS rows_before, sum(greatest(matches, 1))::BIGINT AS rows_after,
    count(*) FILTER (matches = 0) AS unmatched_rows, count(*) FILTER (matches > 1) AS multiplied_rows,
    max(matches) AS max_matches
FROM entering GROUP BY step
