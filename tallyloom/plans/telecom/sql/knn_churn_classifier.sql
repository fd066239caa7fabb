-- uses: training_neighbours
SELECT customer_id, churn, predicted, count(*)::INTEGER AS votes
FROM training_neighbours WHERE split = 'test' AND place <= 5 GROUP BY customer_id, churn, predicted
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY votes DESC, predicted) = 1
