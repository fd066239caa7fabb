-- uses: repair_jobs_clean
SELECT workshop, count(*) AS job_count, coalesce(sum(body_hours + paint_hours), 0) AS worked_hours,
    worked_hours / job_count AS hours_per_job, 100 * count(towing_date) / job_count AS towed_pct,
    100 * count(*) FILTER (delay_days > 0) / job_count AS delayed_pct, sum(delay_days)::BIGINT AS delay_days,
    avg(delay_days) AS mean_delay
FROM repair_jobs_clean WHERE workshop IS NOT NULL GROUP BY workshop
