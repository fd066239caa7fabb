-- uses: job_amounts
SELECT job_id, component, amount, amount / nullif(sum(amount) OVER (PARTITION BY job_id), 0) AS row_share,
    amount / nullif(sum(amount) OVER (PARTITION BY component), 0) AS column_share
FROM job_amounts
