-- uses: complete_customers
WITH numbers AS (
    SELECT customer_id, split, exited,
        unnest(['credit_score', 'age', 'tenure', 'balance', 'num_products', 'salary', 'points']) AS feature,
        unnest([credit_score, age, tenure, balance, num_products, salary, points]) AS x
    FROM complete_customers),
ranges AS (SELECT feature, min(x) AS lo, max(x) AS hi FROM numbers WHERE split = 'train' GROUP BY ALL),
categories AS (
    SELECT customer_id, split, exited,
        unnest(['has_card', 'is_active', 'satisfaction', 'card_type', 'gender', 'country']) AS name,
        unnest([has_card, is_active, satisfaction, 0, 0, 0]) AS number,
        unnest([has_card::VARCHAR, is_active::VARCHAR, satisfaction::VARCHAR, card_type, gender, country]) AS own_level
    FROM complete_customers),
levels AS (
    SELECT name, own_level AS level FROM categories WHERE split = 'train' GROUP BY name, number, own_level
    QUALIFY row_number() OVER (PARTITION BY name ORDER BY number, own_level) > 1)
SELECT customer_id, feature, split, exited, (x - lo) / if(hi = lo, 1, hi - lo) AS feature_value
FROM numbers JOIN ranges USING (feature)
UNION ALL
SELECT customer_id, name || '_' || level, split, exited, (own_level = level)::DOUBLE
FROM categories JOIN levels USING (name)
