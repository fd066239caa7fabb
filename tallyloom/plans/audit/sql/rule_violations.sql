WITH checks AS (
    SELECT unnest(['trip_ends_before_start', 'trip_start_year', 'trip_end_year', 'rider_age']) AS rule_name,
        unnest([end_time < start_time, year(start_time) <> 2019, coalesce(year(end_time), 0) NOT IN (2019, 2020),
                trunc(2019 - if(isnan(birth_year), NULL, birth_year)) NOT BETWEEN 6 AND 94]) AS broken
    FROM bike_trips
    UNION ALL
    SELECT 'born_after_death', birth_date > death_date FROM patients
    UNION ALL
    SELECT 'films_without_internet', internet_service = 'No' AND streaming_movies IS DISTINCT FROM 'No internet service'
    FROM telecom_customers)
SELECT rule_name, count(*) AS row_count, count(*) FILTER (broken) AS violations FROM checks GROUP BY rule_name
