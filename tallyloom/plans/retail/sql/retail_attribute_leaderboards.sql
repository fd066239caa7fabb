-- uses: matched_sales
WITH entries AS (
    SELECT store, max(COLUMNS(['staff', 'tills', 'self_checkouts', 'skus', 'productivity']))::DOUBLE,
        nullif(max(productivity), 0) AS recorded_productivity, unnest(['top', 'bottom']) AS side
    FROM matched_sales GROUP BY store)
SELECT measure, side,
    row_number() OVER (
        PARTITION BY measure, side ORDER BY if(side = 'top', -measure_value, measure_value), store)::INTEGER AS place,
    store, measure_value
FROM (UNPIVOT entries ON COLUMNS(* EXCLUDE (store, side)) INTO NAME measure VALUE measure_value) QUALIFY place <= 10
