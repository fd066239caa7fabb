-- uses: retail_holidays_clean, retail_mart_build
WITH marked AS (
    SELECT *, EXISTS (FROM retail_mart_build m
        WHERE m.store_id = h.store_id AND m.store = h.store AND sale_date = holiday_date) AS did_trade
    FROM retail_holidays_clean h)
SELECT store_id, store, count(*) AS holidays, count(*) FILTER (did_trade) AS traded,
    count(DISTINCT description) FILTER (did_trade) AS traded_names, 100 * traded / holidays AS opening_pct
FROM marked GROUP BY store_id, store
