-- uses: matched_sales
WITH totals AS (
    SELECT store, region_name, round(sum(revenue), 2) AS revenue, sum(units)::DOUBLE AS units
    FROM matched_sales GROUP BY ALL),
sides AS (SELECT *, unnest(['top', 'bottom']) AS side
    FROM (UNPIVOT totals ON revenue, units INTO NAME measure VALUE total))
SELECT measure, side,
    row_number() OVER (
        PARTITION BY measure, side ORDER BY if(side = 'top', -total, total), store, region_name)::INTEGER AS place,
    store, region_name, total
FROM sides QUALIFY place <= 10
