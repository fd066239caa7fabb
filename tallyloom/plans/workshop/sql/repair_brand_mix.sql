-- uses: job_amounts, repair_jobs_clean
SELECT *, 100 * amount / nullif(sum(amount) OVER (PARTITION BY brand), 0) AS brand_pct,
    100 * amount / nullif(sum(amount) OVER (PARTITION BY component), 0) AS component_pct
FROM (SELECT jobs.brand, component, coalesce(sum(amount), 0) AS amount
    FROM job_amounts JOIN repair_jobs_clean jobs USING (job_id) GROUP BY ALL)
WHERE brand IS NOT NULL
