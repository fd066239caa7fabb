-- uses: ledger
WITH products AS (
    SELECT category || '-' || subcategory AS product, count(*) FILTER (qty > 0) AS purchase_rows,
        count(*) FILTER (qty < 0) AS return_rows,
        sum(bought) / nullif(count(DISTINCT last_day(tran_date)) FILTER (qty > 0), 0) AS monthly_bought,
        sum(returned) / nullif(count(DISTINCT last_day(tran_date)) FILTER (qty < 0), 0) AS monthly_returned,
        100 * return_rows / nullif(purchase_rows, 0) AS return_pct
    FROM ledger WHERE product IS NOT NULL AND tran_date IS NOT NULL AND qty <> 0 GROUP BY product)
SELECT product, row_number() OVER (ORDER BY monthly_returned DESC NULLS LAST, product)::INTEGER AS place,
    * EXCLUDE product
FROM products
