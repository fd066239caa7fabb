-- uses: trips_clean
WITH cells AS (
    SELECT user_type, unnest(['age', 'ride_minutes']) AS measure, unnest([age, ride_minutes]) AS x FROM trips_clean),
boxes AS (
    SELECT user_type, measure, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) - 1e-9 AS low, q3 + 1.5 * (q3 - q1) + 1e-9 AS high
    FROM cells GROUP BY user_type, measure)
SELECT user_type, measure, q1, q2, q3, min(x) FILTER (x >= low) AS low_whisker,
    max(x) FILTER (x <= high) AS high_whisker, count(*) FILTER (x < low) AS low_outliers,
    count(*) FILTER (x > high) AS high_outliers
FROM cells JOIN boxes USING (user_type, measure) GROUP BY ALL
