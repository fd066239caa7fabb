-- uses: matched_sales
WITH points AS (
    SELECT 'productivity' AS outcome, productivity AS x,
        unnest(['tills', 'self_checkouts', 'staff', 'self_checkout_pct']) AS driver,
        unnest([tills, self_checkouts, staff, self_checkout_pct]) AS y
    FROM matched_sales
    UNION ALL
    SELECT 'units', units, unnest(['revenue', 'skus', 'skus_up', 'skus_down']),
        unnest([revenue, skus, skus_up, skus_down])
    FROM matched_sales)
SELECT outcome, driver, count(y) AS pair_count, nullif(corr(x, y), 'NaN') AS correlation FROM points GROUP BY ALL
