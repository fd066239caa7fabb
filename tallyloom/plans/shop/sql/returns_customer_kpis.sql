-- uses: ledger
WITH undone AS (SELECT transaction_id FROM ledger GROUP BY ALL HAVING min(qty) < 0 AND sum(qty) = 0),
marked AS (SELECT *, transaction_id IN (FROM undone) AS is_undone FROM ledger WHERE customer_id IS NOT NULL)
SELECT count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) FILTER (qty > 0) AS buyers,
    count(DISTINCT customer_id) FILTER (qty < 0) AS returners, 100 * returners / nullif(buyers, 0) AS returner_pct,
    count(DISTINCT (customer_id, transaction_id)) FILTER (qty < 0) / nullif(returners, 0) AS mean_return_transactions,
    sum(returned) / nullif(returners, 0) AS mean_units_returned,
    sum(-amount) FILTER (qty < 0) / nullif(returners, 0) AS mean_amount_returned,
    count(DISTINCT customer_id) FILTER (is_undone) AS full_returners,
    100 * full_returners / nullif(customers, 0) AS full_returner_pct
FROM marked
