-- uses: clean_sales
WITH cells AS (
    SELECT *, min(x) OVER (PARTITION BY measure) AS lo, max(x) OVER (PARTITION BY measure) AS hi
    FROM (SELECT unnest(['price_rise', 'price_fall']) AS measure, unnest([avg(price_rise), avg(price_fall)]) AS x
        FROM clean_sales GROUP BY sale_date))
SELECT measure, bin, lo + bin * (hi - lo) / 20 AS lower_edge, lo + (bin + 1) * (hi - lo) / 20 AS upper_edge,
    count(*) FILTER (bin = if(x = hi, 19, floor(20 * (x - lo) / (hi - lo) + 1e-9))) AS days
FROM (SELECT *, unnest(range(20))::INTEGER AS bin FROM cells) GROUP BY measure, bin, lo, hi
