-- uses: matched_sales
WITH totals AS (
    SELECT city, store, round(sum(revenue), 2) AS revenue, sum(units)::DOUBLE AS units FROM matched_sales GROUP BY ALL),
sides AS (SELECT *, unnest(['top', 'bottom']) AS side
    FROM (UNPIVOT totals ON revenue, units INTO NAME measure VALUE total))
SELECT city, measure, side,
    row_number() OVER (PARTITION BY city, measure, side
        ORDER BY if(side = 'top', -total, total), store)::INTEGER AS place,
    store, total
FROM sides QUALIFY place <= 5
