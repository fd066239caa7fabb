-- uses: clean_sales
WITH days AS (
    SELECT unnest(if(month(sale_date) = 12, ['all'], ['all', 'no_december'])) AS scope, sale_date,
        round(sum(revenue), 2) AS revenue, sum(units)::DOUBLE AS units
    FROM clean_sales GROUP BY sale_date)
SELECT measure, scope, row_number() OVER (PARTITION BY measure, scope ORDER BY total DESC, sale_date)::INTEGER AS place,
    sale_date, total
FROM (UNPIVOT days ON revenue, units INTO NAME measure VALUE total) QUALIFY place <= 10
