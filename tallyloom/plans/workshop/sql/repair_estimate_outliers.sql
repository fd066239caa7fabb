-- uses: job_amounts
WITH outliers AS (
    SELECT job_id, component, quantile_cont(amount, 0.25) OVER w AS q1, quantile_cont(amount, 0.75) OVER w AS q3
    FROM job_amounts WINDOW w AS (PARTITION BY component)
    QUALIFY amount NOT BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9)
SELECT job_id, string_agg(component || '_estimate', ',' ORDER BY
    list_position(['parts', 'body_labour', 'paint_labour', 'paint_material', 'extra_material'], component)) AS outlying
FROM outliers GROUP BY job_id
