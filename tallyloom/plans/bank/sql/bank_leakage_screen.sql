WITH cells AS (
    SELECT customer_id, unnest(range(9)) AS turn,
        unnest(['credit_score', 'age', 'tenure', 'balance', 'num_products', 'salary', 'exited', 'complain', 'points'])
            AS name,
        unnest([credit_score, age, tenure, balance, num_products, salary, exited, complain, points]) AS x
    FROM bank_customers)
SELECT a.name AS first_column, b.name AS second_column, count(*) FILTER (isfinite(a.x) AND isfinite(b.x)) AS pair_count,
    nullif(corr(a.x, b.x) FILTER (isfinite(a.x) AND isfinite(b.x)), 'NaN') AS correlation
FROM cells a JOIN cells b ON a.customer_id = b.customer_id AND a.turn > b.turn GROUP BY ALL
