-- uses: matched_sales
WITH months AS (
    SELECT city, year(sale_date)::INTEGER AS sale_year, month(sale_date)::INTEGER AS sale_month,
        sum(revenue) AS revenue, sum(units)::BIGINT AS units, count(DISTINCT store) AS active_stores
    FROM matched_sales GROUP BY ALL)
SELECT now.*, earlier.revenue AS revenue_year_before, earlier.units AS units_year_before
FROM months now LEFT JOIN months earlier
    ON earlier.city = now.city AND earlier.sale_year = now.sale_year - 1 AND earlier.sale_month = now.sale_month
