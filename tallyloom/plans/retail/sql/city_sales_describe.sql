-- uses: matched_sales
SELECT city, measure, count(*) AS day_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS lowest,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS highest
FROM (SELECT city, unnest(['revenue', 'units']) AS measure, unnest([revenue, units]) AS x FROM matched_sales)
GROUP BY ALL
