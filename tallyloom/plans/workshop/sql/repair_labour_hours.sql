-- uses: repair_jobs_clean
SELECT workshop, year(start_date)::INTEGER AS start_year, month(start_date)::INTEGER AS start_month,
    count(*) AS job_count,
    coalesce(sum(body_hours_estimate + paint_hours_estimate), 0) AS estimated_hours,
    coalesce(sum(body_hours + paint_hours), 0) AS worked_hours,
    estimated_hours / nullif(worked_hours, 0) AS estimate_ratio,
    avg(body_labour_estimate / nullif(body_hours_estimate, 0)) AS body_rate,
    avg(paint_labour_estimate / nullif(paint_hours_estimate, 0)) AS paint_rate
FROM repair_jobs_clean WHERE workshop IS NOT NULL AND start_date IS NOT NULL GROUP BY workshop, start_year, start_month
