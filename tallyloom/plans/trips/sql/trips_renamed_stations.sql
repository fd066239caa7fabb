WITH mentions AS (
    SELECT unnest([from_station_id, to_station_id]) AS station_id, unnest([from_station_name, to_station_name]) AS name
    FROM bike_trips)
SELECT station_id, count(DISTINCT regexp_replace(regexp_replace(regexp_replace(name,
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '[\pZ\t-\r\x85]{2,}', ' ', 'g'),
        '[\pZ\t-\r\x85]*-[\pZ\t-\r\x85]*', '-', 'g')) AS name_count
FROM mentions WHERE station_id IS NOT NULL GROUP BY station_id HAVING name_count > 1
