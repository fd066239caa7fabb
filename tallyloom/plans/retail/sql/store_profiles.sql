-- uses: retail_mart_build
SELECT store, sum(units)::BIGINT AS units, sum(revenue) AS revenue, sum(skus_up)::BIGINT AS skus_up,
    sum(skus_down)::BIGINT AS skus_down, sum(event_count)::BIGINT AS event_count,
    avg(price_rise) AS price_rise, avg(price_fall) AS price_fall,
    any_value(productivity ORDER BY sale_date, productivity) AS productivity,
    any_value(staff ORDER BY sale_date, staff) AS staff,
    any_value(skus ORDER BY sale_date, skus) AS skus,
    any_value(tills ORDER BY sale_date, tills) AS tills,
    any_value(self_checkouts ORDER BY sale_date, self_checkouts) AS self_checkouts,
    any_value(city ORDER BY sale_date, city) AS city,
    any_value(region_name ORDER BY sale_date, region_name) AS region_name,
    any_value(schedule ORDER BY sale_date, schedule) AS schedule
FROM retail_mart_build GROUP BY store
