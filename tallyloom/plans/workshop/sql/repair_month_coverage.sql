-- uses: repair_jobs_clean
WITH years AS (
    SELECT workshop, year(start_date)::INTEGER AS start_year, count(*) AS job_count,
        list(DISTINCT month(start_date)) AS seen
    FROM repair_jobs_clean WHERE workshop IS NOT NULL AND start_date IS NOT NULL GROUP BY ALL)
SELECT workshop, start_year, job_count, len(seen)::INTEGER AS months_present,
    coalesce(array_to_string([m FOR m IN range(1, 13) IF NOT list_contains(seen, m)], ','), '') AS missing_months
FROM years
