-- uses: typed_subscribers
WITH cells AS (
    SELECT customer_id, churn, unnest(['tenure', 'monthly_charges', 'total_charges']) AS name,
        unnest([1, 2, 3]) AS turn,
        unnest([tenure, monthly_charges, total_charges]) AS x
    FROM typed_subscribers
    WHERE total_charges IS NOT NULL AND churn IS NOT NULL AND tenure IS NOT NULL AND isfinite(monthly_charges)),
binned AS (
    SELECT *,
        least(floor(20 * (x - min(x) OVER w) / nullif(max(x) OVER w - min(x) OVER w, 0) + 1e-9), 19)::INTEGER AS bin
    FROM cells WINDOW w AS (PARTITION BY name))
SELECT a.name AS x_column, b.name AS y_column, a.churn, a.bin AS x_bin, b.bin AS y_bin, count(*) AS customers
FROM binned a JOIN binned b ON a.customer_id = b.customer_id AND a.turn <= b.turn GROUP BY ALL
