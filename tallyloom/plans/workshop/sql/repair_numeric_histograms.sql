-- uses: repair_jobs_clean
WITH cells AS (
    SELECT *, min(x) OVER (PARTITION BY measure) AS lo, max(x) OVER (PARTITION BY measure) AS hi
    FROM (UNPIVOT (SELECT COLUMNS('kms|repair_time|delay_days|_estimate|_hours')::DOUBLE FROM repair_jobs_clean)
        ON COLUMNS(*) INTO NAME measure VALUE x))
SELECT measure, bin, lo + bin * (hi - lo) / 20 AS lower_edge, lo + (bin + 1) * (hi - lo) / 20 AS upper_edge,
    count(*) FILTER (bin = if(x = hi, 19, floor(20 * (x - lo) / (hi - lo) + 1e-9))) AS job_count
FROM (SELECT *, unnest(range(20))::INTEGER AS bin FROM cells) GROUP BY measure, bin, lo, hi
