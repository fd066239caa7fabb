-- uses: retail_mart_build
WITH sides AS (
    SELECT units, unnest(['event', 'event_intensity', 'open_holiday', 'fixed_holiday']) AS comparison,
        unnest([event_count > 0, event_count >= 5, holiday_status = 'aberto',
                holiday_status = 'aberto' AND holiday_fixed = 'sim']) AS treated,
        unnest([event_count = 0, event_count IN (1, 2), holiday_status = 'não houve feriado',
                holiday_status = 'aberto' AND holiday_fixed = 'não']) AS baseline
    FROM retail_mart_build)
SELECT comparison, count(*) FILTER (treated) AS treated_rows, count(*) FILTER (baseline) AS baseline_rows,
    avg(units) FILTER (treated) AS treated_mean, avg(units) FILTER (baseline) AS baseline_mean,
    100 * (treated_mean - baseline_mean) / nullif(baseline_mean, 0) AS uplift_pct
FROM sides GROUP BY comparison
