-- uses: trips_clean
SELECT user_type, edge, hour(moment)::INTEGER AS hour_of_day, count(*) AS trips,
    nullif(count(*) FILTER (isodow(moment) = 1), 0) AS monday,
    nullif(count(*) FILTER (isodow(moment) = 2), 0) AS tuesday,
    nullif(count(*) FILTER (isodow(moment) = 3), 0) AS wednesday,
    nullif(count(*) FILTER (isodow(moment) = 4), 0) AS thursday,
    nullif(count(*) FILTER (isodow(moment) = 5), 0) AS friday,
    nullif(count(*) FILTER (isodow(moment) = 6), 0) AS saturday,
    nullif(count(*) FILTER (isodow(moment) = 7), 0) AS sunday
FROM (SELECT user_type, unnest(['start', 'end']) AS edge, unnest([start_time, end_time]) AS moment FROM trips_clean)
GROUP BY ALL
