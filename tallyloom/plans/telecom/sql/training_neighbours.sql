WITH points AS (
    SELECT customer_id, churn, tenure::DOUBLE AS x, monthly_charges AS y,
        if(row_number() OVER (PARTITION BY churn ORDER BY md5('42:' || customer_id))
            <= count(*) OVER (PARTITION BY churn) // 5, 'test', 'train') AS split
    FROM telecom_customers WHERE churn IS NOT NULL AND isfinite(x) AND isfinite(y)),
nearest AS (
    SELECT a.customer_id, a.churn, a.split,
        min({'gap': round((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2, 6), 'id': b.customer_id, 'churn': b.churn}, 12) AS found
    FROM points a JOIN points b ON b.split = 'train' GROUP BY ALL)
SELECT customer_id, churn, split, place, other.churn AS predicted
FROM (SELECT *, generate_subscripts(found, 1) AS place, unnest(found) AS other FROM nearest)
