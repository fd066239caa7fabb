-- uses: clean_sales
SELECT store, sale_date, sum(revenue) AS revenue FROM clean_sales GROUP BY ALL
