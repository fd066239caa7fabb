-- uses: trips_clean
WITH cells AS (
    SELECT user_type, gender, unnest(['age', 'minutes', 'weekday', 'hour']) AS attribute,
        unnest([age, floor(ride_minutes)::BIGINT, isodow(start_time), hour(start_time)]) AS mode_value
    FROM trips_clean)
SELECT *, count(*) AS trips FROM cells GROUP BY user_type, gender, attribute, mode_value
QUALIFY rank() OVER (PARTITION BY user_type, gender, attribute ORDER BY count(*) DESC) = 1
