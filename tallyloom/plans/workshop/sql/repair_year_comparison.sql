-- uses: repair_jobs_clean
WITH cells AS (
    SELECT start_date, unnest(['jobs', 'revenue', 'labour_revenue', 'worked_hours']) AS measure,
        unnest([1, total_estimate, body_labour_estimate + paint_labour_estimate, body_hours + paint_hours]) AS x
    FROM repair_jobs_clean WHERE year(start_date) IN (2022, 2023))
SELECT month(start_date)::INTEGER AS start_month, measure,
    sum(coalesce(x, 0)) FILTER (year(start_date) = 2022) AS in_2022,
    sum(coalesce(x, 0)) FILTER (year(start_date) = 2023) AS in_2023
FROM cells GROUP BY ALL
