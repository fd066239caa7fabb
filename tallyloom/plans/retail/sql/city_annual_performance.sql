-- uses: matched_sales
WITH years AS (
    SELECT city, year(sale_date)::INTEGER AS sale_year, sum(revenue) AS revenue, sum(units)::BIGINT AS units,
        count(DISTINCT store) AS active_stores
    FROM matched_sales GROUP BY ALL)
SELECT *, revenue / active_stores AS revenue_per_store, units / active_stores AS units_per_store,
    if(row_number() OVER w = 1, 0, 100 * (revenue / nullif(lag(revenue) OVER w, 0) - 1)) AS revenue_growth_pct,
    if(row_number() OVER w = 1, 0, 100 * (units / nullif(lag(units) OVER w, 0) - 1)) AS units_growth_pct,
    if(row_number() OVER w = 1, 0, 100 * (active_stores / lag(active_stores) OVER w - 1)) AS stores_growth_pct
FROM years WINDOW w AS (PARTITION BY city ORDER BY sale_year)
