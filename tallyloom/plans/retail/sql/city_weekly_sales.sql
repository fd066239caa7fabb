-- uses: matched_sales
WITH weeks AS (
    SELECT city, isoyear(sale_date)::INTEGER AS iso_year, week(sale_date)::INTEGER AS iso_week,
        round(sum(revenue), 2) AS revenue, sum(units)::BIGINT AS units
    FROM matched_sales GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY city ORDER BY revenue DESC, iso_year, iso_week)::INTEGER AS place FROM weeks
