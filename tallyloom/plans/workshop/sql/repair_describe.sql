-- uses: repair_jobs_clean
SELECT measure, count(*) AS job_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS lowest,
    quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS q2, quantile_cont(x, 0.75) AS q3, max(x) AS highest
FROM (UNPIVOT (SELECT COLUMNS('kms|repair_time|delay_days|_estimate|_hours')::DOUBLE FROM repair_jobs_clean)
    ON COLUMNS(*) INTO NAME measure VALUE x)
GROUP BY measure
