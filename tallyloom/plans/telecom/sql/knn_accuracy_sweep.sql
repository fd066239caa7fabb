-- uses: training_neighbours
WITH winners AS (
    SELECT k, split, churn, predicted FROM (SELECT *, unnest(range(place, 13))::INTEGER AS k FROM training_neighbours)
    GROUP BY customer_id, k, split, churn, predicted
    QUALIFY row_number() OVER (PARTITION BY customer_id, k ORDER BY count(*) DESC, predicted) = 1)
SELECT k, split, count(*) AS row_count, count(*) FILTER (churn = predicted) AS correct, correct / row_count AS accuracy
FROM winners GROUP BY k, split
