-- uses: retail_mart_build
WITH days AS (
    SELECT store, sale_date, max(event_count) AS event_count, sum(units)::BIGINT AS units
    FROM retail_mart_build WHERE event_count > 0 GROUP BY store, sale_date)
SELECT row_number() OVER (ORDER BY event_count DESC, store, sale_date)::INTEGER AS place, *
FROM days QUALIFY place <= 15
