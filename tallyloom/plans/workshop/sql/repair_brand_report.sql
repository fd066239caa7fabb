-- uses: repair_jobs_clean
SELECT brand, row_number() OVER (ORDER BY count(*) DESC, brand)::INTEGER AS place, count(*) AS job_count,
    sum(coalesce(total_estimate, 0)) AS revenue, revenue / job_count AS revenue_per_job,
    100 * revenue / (SELECT nullif(sum(total_estimate), 0) FROM repair_jobs_clean) AS revenue_pct,
    100 * count(*) FILTER (delay_days > 0) / job_count AS delayed_pct, avg(delay_days) AS mean_delay
FROM repair_jobs_clean WHERE brand IS NOT NULL GROUP BY brand
