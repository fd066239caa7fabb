-- uses: matched_sales
WITH cells AS (
    UNPIVOT (SELECT COLUMNS(['units', 'revenue', 'skus_up', 'skus_down', 'price_rise', 'price_fall', 'productivity',
        'staff', 'skus', 'tills', 'self_checkouts'])::DOUBLE FROM matched_sales)
        ON COLUMNS(*) INTO NAME measure VALUE x),
boxes AS (
    SELECT measure, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM cells GROUP BY measure)
SELECT measure, q1, q2, q3, min(x) FILTER (x >= low) AS low_whisker, max(x) FILTER (x <= high) AS high_whisker,
    count(*) FILTER (x < low) AS low_outliers, count(*) FILTER (x > high) AS high_outliers
FROM cells JOIN boxes USING (measure) GROUP BY ALL
