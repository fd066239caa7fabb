-- uses: repair_jobs_clean
WITH brands AS (
    SELECT brand, count(*) AS job_count, count(*) FILTER (delay_days > 0) / job_count AS delayed_share
    FROM repair_jobs_clean WHERE brand IS NOT NULL GROUP BY brand)
SELECT row_number() OVER (ORDER BY delayed_share DESC, brand)::INTEGER AS place, * FROM brands QUALIFY place <= 15
