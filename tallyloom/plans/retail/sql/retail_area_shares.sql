-- uses: matched_sales
WITH areas AS (
    SELECT area_kind, area, count(DISTINCT store) AS store_count, sum(revenue) AS revenue, sum(units)::BIGINT AS units
    FROM (SELECT *, unnest(['region', 'city']) AS area_kind, unnest([region_name, city]) AS area FROM matched_sales)
    GROUP BY ALL)
SELECT *, 100 * revenue / (SELECT nullif(sum(revenue), 0) FROM matched_sales) AS revenue_pct,
    100 * units / (SELECT nullif(sum(units), 0) FROM matched_sales) AS units_pct
FROM areas
