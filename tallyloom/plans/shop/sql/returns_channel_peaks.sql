-- uses: ledger
WITH entries AS (
    SELECT store_type, unnest(['sales_day', 'sales_month', 'returns_month']) AS ranking,
        unnest([tran_date, date_trunc('month', tran_date)::DATE, date_trunc('month', tran_date)::DATE]) AS period_start,
        unnest([bought, bought, returned]) AS moved
    FROM ledger WHERE store_type IS NOT NULL AND tran_date IS NOT NULL)
SELECT store_type, ranking,
    row_number() OVER (PARTITION BY store_type, ranking ORDER BY sum(moved) DESC, period_start)::INTEGER AS place,
    period_start, sum(moved)::BIGINT AS units
FROM entries WHERE moved > 0 GROUP BY store_type, ranking, period_start QUALIFY place <= 10
