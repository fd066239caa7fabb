-- uses: repair_jobs_clean
WITH spans AS (
    SELECT workshop, authorization_date - towing_date AS towing_to_authorization,
        start_date - towing_date AS towing_to_start, scheduled_date - authorization_date AS authorization_to_scheduled,
        start_date - authorization_date AS authorization_to_start,
        end_date - authorization_date AS authorization_to_end,
        start_date - scheduled_date AS scheduled_to_start, end_date - start_date AS start_to_end,
        if(towing_date IS NULL, NULL, scheduled_date - authorization_date) AS towed_authorization_to_scheduled
    FROM repair_jobs_clean WHERE workshop IS NOT NULL)
SELECT workshop, span, count(days) AS job_count, avg(days) AS mean_days
FROM spans UNPIVOT INCLUDE NULLS (days FOR span IN (COLUMNS(* EXCLUDE workshop))) GROUP BY ALL
