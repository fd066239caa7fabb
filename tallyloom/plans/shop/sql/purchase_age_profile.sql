WITH purchases AS (
    SELECT min(age) AS age FROM shop_transactions JOIN bank_customers USING (customer_id)
    WHERE qty > 0 AND age IS NOT NULL GROUP BY transaction_id)
SELECT age, count(*) AS transaction_count, 100 * count(*) / (SELECT count(*) FROM purchases) AS share_pct,
    (SELECT avg(age) FROM purchases) AS overall_mean_age
FROM purchases GROUP BY age
