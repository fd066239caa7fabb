-- uses: retail_mart_build
WITH sides AS (
    SELECT store, units, unnest(['event', 'event_intensity']) AS comparison,
        unnest([event_count > 0, event_count >= 5]) AS treated,
        unnest([event_count = 0, event_count IN (1, 2)]) AS baseline
    FROM retail_mart_build)
SELECT store, comparison, count(*) FILTER (treated) AS treated_rows, count(*) FILTER (baseline) AS baseline_rows,
    avg(units) FILTER (treated) AS treated_mean, avg(units) FILTER (baseline) AS baseline_mean,
    100 * (treated_mean - baseline_mean) / nullif(baseline_mean, 0) AS uplift_pct
FROM sides GROUP BY store, comparison
