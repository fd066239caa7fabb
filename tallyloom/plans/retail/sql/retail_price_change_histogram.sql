-- uses: clean_sales
WITH cells AS (
    SELECT *, min(x) OVER (PARTITION BY measure) AS lo, max(x) OVER (PARTITION BY measure) AS hi
    FROM (SELECT unnest(['price_rise', 'price_fall']) AS measure, unnest([price_rise, price_fall]) AS x,
        unnest([skus_up, skus_down]) AS weight FROM clean_sales))
SELECT measure, bin, lo + bin * (hi - lo) / 50 AS lower_edge, lo + (bin + 1) * (hi - lo) / 50 AS upper_edge,
    sum(if(bin = if(x = hi, 49, floor(50 * (x - lo) / (hi - lo) + 1e-9)), weight, 0))::BIGINT AS products
FROM (SELECT *, unnest(range(50))::INTEGER AS bin FROM cells) GROUP BY measure, bin, lo, hi
