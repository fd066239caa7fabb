-- uses: trips_clean
SELECT user_type, count(*) AS trips,
    count(*) FILTER (NOT weekend) / nullif(count(DISTINCT day_of_week) FILTER (NOT weekend), 0) AS weekday_trips,
    count(*) FILTER (weekend) / nullif(count(DISTINCT day_of_week) FILTER (weekend), 0) AS weekend_trips,
    100 * (weekend_trips - weekday_trips) / weekday_trips AS trips_change_pct,
    avg(ride_minutes) FILTER (NOT weekend) AS weekday_minutes, avg(ride_minutes) FILTER (weekend) AS weekend_minutes,
    100 * (weekend_minutes - weekday_minutes) / nullif(weekday_minutes, 0) AS minutes_change_pct
FROM (SELECT *, isodow(start_time) > 5 AS weekend FROM trips_clean) GROUP BY user_type
