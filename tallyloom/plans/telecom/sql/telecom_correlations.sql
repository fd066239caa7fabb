-- uses: typed_subscribers
WITH points AS (
    SELECT unnest(['monthly_charges', 'total_charges', 'total_charges']) AS first_column,
        unnest(['tenure', 'tenure', 'monthly_charges']) AS second_column,
        unnest([monthly_charges, total_charges, total_charges]) AS x, unnest([tenure, tenure, monthly_charges]) AS y
    FROM typed_subscribers WHERE total_charges IS NOT NULL)
SELECT first_column, second_column, count(*) AS pair_count, corr(x, y) AS correlation
FROM points WHERE isfinite(x) AND isfinite(y) GROUP BY ALL
