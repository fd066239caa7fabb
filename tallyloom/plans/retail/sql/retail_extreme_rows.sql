-- uses: clean_sales
WITH ordered AS (
    SELECT *, row_number() OVER (PARTITION BY measure ORDER BY measure_value DESC, store, sale_date) AS row_no,
        greatest(count(*) OVER (PARTITION BY measure) - 10, 0) AS before_tail
    FROM (SELECT store, sale_date, unnest(['revenue', 'skus_up', 'skus_down']) AS measure,
            unnest([revenue, skus_up, skus_down]) AS measure_value
        FROM clean_sales))
SELECT measure, 'head' AS side, row_no::INTEGER AS place, store, sale_date, measure_value FROM ordered
WHERE row_no <= 10
UNION ALL
SELECT measure, 'tail', (row_no - before_tail)::INTEGER, store, sale_date, measure_value
FROM ordered WHERE row_no > before_tail
