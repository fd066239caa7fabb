-- uses: trips_clean
SELECT user_type, gender, edge,
    row_number() OVER (PARTITION BY user_type, gender, edge ORDER BY count(*) DESC, station)::INTEGER AS place,
    station, count(*) AS trips
FROM (SELECT *, unnest(['start', 'end']) AS edge, unnest([from_station_name, to_station_name]) AS station
    FROM trips_clean)
GROUP BY user_type, gender, edge, station QUALIFY place <= 10
