-- uses: tidy_sales
SELECT DISTINCT * FROM tidy_sales
WHERE COLUMNS(*) IS NOT NULL AND NOT (isnan(revenue) OR isnan(price_rise) OR isnan(price_fall))
