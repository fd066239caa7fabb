-- uses: job_amounts
SELECT *, 100 * amount / nullif(sum(amount) OVER (PARTITION BY workshop), 0) AS workshop_pct,
    100 * amount / nullif(sum(amount) OVER (PARTITION BY component), 0) AS component_pct
FROM (SELECT workshop, component, coalesce(sum(amount), 0) AS amount FROM job_amounts GROUP BY ALL)
WHERE workshop IS NOT NULL
