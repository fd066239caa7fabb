-- uses: bank_feature_matrix
WITH points AS (
    SELECT customer_id AS id, exited, list(feature_value ORDER BY feature) AS vector
    FROM bank_feature_matrix WHERE split = 'train' GROUP BY ALL),
nearest AS (
    SELECT a.id, a.exited, min({'gap': round(list_distance(a.vector, b.vector), 12), 'id': b.id}) AS other
    FROM points a JOIN points b ON a.id <> b.id GROUP BY ALL)
SELECT a.id AS removed_id, b.id AS kept_id, a.other.gap AS distance
FROM nearest a JOIN nearest b ON a.other.id = b.id AND b.other.id = a.id AND a.exited <> b.exited
WHERE a.exited = (SELECT exited FROM points GROUP BY exited ORDER BY count(*) DESC, exited LIMIT 1)
