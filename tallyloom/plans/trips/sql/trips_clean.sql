WITH tidy AS (
    SELECT DISTINCT COLUMNS('_id$|_time$'), trunc(2019 - birth_year) AS years,
        regexp_replace(regexp_replace(regexp_replace(COLUMNS('_name$|user_type|gender'),
        '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), '[\pZ\t-\r\x85]{2,}', ' ', 'g'),
        '[\pZ\t-\r\x85]*-[\pZ\t-\r\x85]*', '-', 'g')
    FROM bike_trips WHERE COLUMNS(*) IS NOT NULL)
SELECT trip_id, start_time, end_time, bike_id, from_station_id, from_station_name, to_station_id, to_station_name,
    CASE user_type WHEN 'Subscriber' THEN 'Member' WHEN 'Customer' THEN 'Casual Rider' ELSE user_type END AS user_type,
    gender, years::INTEGER AS age, (epoch_us(end_time) - epoch_us(start_time)) / 60e6 AS ride_minutes,
    dayname(start_time) AS day_of_week
FROM tidy WHERE end_time >= start_time AND years BETWEEN 6 AND 94
