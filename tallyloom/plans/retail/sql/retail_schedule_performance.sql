-- uses: matched_sales
SELECT schedule, open_hours, count(DISTINCT store) AS store_count, count(*) AS day_count, avg(revenue) AS mean_revenue,
    avg(units) AS mean_units, avg(productivity) AS mean_productivity
FROM matched_sales GROUP BY ALL
