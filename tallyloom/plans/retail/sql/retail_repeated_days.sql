-- uses: clean_sales
SELECT * FROM clean_sales QUALIFY count(*) OVER (PARTITION BY store, sale_date) > 1
