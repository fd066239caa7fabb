-- uses: trips_clean
SELECT user_type, attribute, level, count(*) AS trips, avg(ride_minutes) AS mean_minutes,
    100 * trips / sum(trips) OVER (PARTITION BY user_type, attribute) AS share_pct
FROM (SELECT *, unnest(['gender', 'age', 'day_of_week']) AS attribute,
    unnest([gender, age::VARCHAR, day_of_week]) AS level FROM trips_clean)
GROUP BY user_type, attribute, level
