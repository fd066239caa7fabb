-- uses: repair_jobs_clean
SELECT workshop,
    CASE WHEN scheduled_date IS NULL THEN 'unknown' WHEN start_date < scheduled_date THEN 'early'
         WHEN start_date = scheduled_date THEN 'on_time' ELSE 'late' END AS start_kind,
    count(*) AS job_count, count(towing_date) AS towed_jobs, count(*) FILTER (delay_days > 0) AS delayed_jobs,
    100 * delayed_jobs / job_count AS delayed_pct, avg(delay_days) AS mean_delay
FROM repair_jobs_clean WHERE workshop IS NOT NULL GROUP BY workshop, start_kind
