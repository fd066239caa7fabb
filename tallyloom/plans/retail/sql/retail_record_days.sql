-- uses: daily_revenue
WITH scoped AS (
    SELECT unnest(if(month(sale_date) = 12, ['all'], ['all', 'no_december'])) AS scope, store, sale_date,
        round(revenue, 2) AS revenue
    FROM daily_revenue),
records AS (FROM scoped QUALIFY revenue = max(revenue) OVER (PARTITION BY scope, store))
SELECT *, row_number() OVER (PARTITION BY scope ORDER BY revenue DESC, store, sale_date) AS place FROM records
