-- uses: daily_revenue
SELECT store, sale_date, (row_number() OVER w)::INTEGER AS day_no, month(sale_date)::INTEGER AS sale_month, revenue,
    lag(revenue, 1) OVER w AS lag_1, lag(revenue, 7) OVER w AS lag_7,
    if(sale_date <= DATE '2022-07-02', 'train', 'test') AS split
FROM daily_revenue WINDOW w AS (PARTITION BY store ORDER BY sale_date) QUALIFY lag_7 IS NOT NULL
