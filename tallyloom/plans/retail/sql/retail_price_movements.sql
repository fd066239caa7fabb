-- uses: matched_sales
SELECT region_name, sum(skus_up)::BIGINT AS skus_up, sum(skus_down)::BIGINT AS skus_down,
    100 * sum(skus_up) / nullif(sum(skus), 0) AS up_pct, 100 * sum(skus_down) / nullif(sum(skus), 0) AS down_pct,
    100 * sum(skus_up) / nullif(sum(skus_up + skus_down), 0) AS up_share_pct,
    avg(price_rise) AS mean_rise, avg(price_fall) AS mean_fall
FROM matched_sales GROUP BY region_name
