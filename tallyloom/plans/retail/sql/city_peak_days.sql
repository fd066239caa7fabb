-- uses: matched_sales
WITH days AS (SELECT city, sale_date, round(sum(revenue), 2) AS revenue FROM matched_sales GROUP BY ALL),
entries AS (SELECT *, unnest(['best', 'best_no_december', 'worst']) AS ranking FROM days)
SELECT city, ranking,
    row_number() OVER (
        PARTITION BY city, ranking ORDER BY if(ranking = 'worst', revenue, -revenue), sale_date)::INTEGER AS place,
    sale_date, revenue
FROM entries WHERE ranking <> 'best_no_december' OR month(sale_date) <> 12 QUALIFY place <= 15
