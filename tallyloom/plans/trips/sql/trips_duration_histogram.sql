-- uses: trips_clean
WITH binned AS (
    SELECT user_type, floor(ride_minutes)::INTEGER AS m, min(m) OVER () AS lo, max(m) OVER () AS hi
    FROM trips_clean WHERE ride_minutes <= 60)
SELECT user_type, bin, lo + bin * (hi - lo) / 20 AS lower_edge,
    count(*) FILTER (bin = if(m = hi, 19, 20 * (m - lo) // (hi - lo))) AS trips
FROM (SELECT *, unnest(range(20))::INTEGER AS bin FROM binned) GROUP BY user_type, bin, lo, hi
