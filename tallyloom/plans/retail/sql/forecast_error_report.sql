-- uses: forecast_features
WITH errors AS (
    SELECT store, revenue, abs(revenue - lag_7) AS miss,
        row_number() OVER (PARTITION BY store ORDER BY sale_date) AS step
    FROM forecast_features WHERE split = 'test')
SELECT store, count(*) AS test_days, avg(miss * miss) AS mse, sqrt(mse) AS rmse, avg(miss) AS mae,
    1 - mse / nullif(var_pop(revenue), 0) AS r2, if(test_days > 1, regr_slope(miss, step), NULL) AS slope,
    if(test_days > 1, regr_intercept(miss, step), NULL) AS intercept
FROM errors GROUP BY store
