WITH points AS (
    SELECT customer_id, tenure::DOUBLE AS x, monthly_charges AS y FROM telecom_customers
    WHERE isfinite(x) AND isfinite(y)),
nearest AS (
    SELECT a.customer_id, min({'gap': round((a.x - b.x) ^ 2 + (a.y - b.y) ^ 2, 6), 'id': b.customer_id}, 6) AS found
    FROM points a JOIN points b ON a.customer_id <> b.customer_id GROUP BY ALL)
SELECT customer_id, place, other.id AS neighbour_id, other.gap AS squared_distance
FROM (SELECT customer_id, generate_subscripts(found, 1)::INTEGER AS place, unnest(found) AS other FROM nearest)
