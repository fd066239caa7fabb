-- uses: daily_revenue
SELECT store, avg(revenue) AS mean_revenue FROM daily_revenue GROUP BY store
QUALIFY mean_revenue >= avg(mean_revenue) OVER ()
