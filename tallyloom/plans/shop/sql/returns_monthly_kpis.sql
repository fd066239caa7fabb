-- uses: ledger
SELECT year(tran_date)::INTEGER AS tran_year, month(tran_date)::INTEGER AS tran_month, count(customer_id) AS visits,
    count(DISTINCT customer_id) AS customers,
    customers - lag(customers) OVER (ORDER BY tran_year, tran_month) AS customer_change,
    count(*) FILTER (qty > 0) AS purchase_rows, sum(bought)::BIGINT AS units_bought,
    sum(if(qty > 0, amount, 0)) AS amount_bought,
    count(*) FILTER (qty < 0) AS return_rows, sum(returned)::BIGINT AS units_returned,
    sum(if(qty < 0, -amount, 0)) AS amount_returned, 100 * units_returned / nullif(units_bought, 0) AS return_pct
FROM ledger WHERE tran_date IS NOT NULL GROUP BY tran_year, tran_month
