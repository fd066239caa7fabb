-- uses: typed_subscribers
WITH kept AS (
    SELECT *, if(senior_citizen = 1, 'Senior', 'Not Senior') AS segment, count(*) OVER own AS size,
        100 * size / count(*) OVER () AS segment_pct,
        100 * sum(total_charges) OVER own / nullif(sum(total_charges) OVER (), 0) AS spend_pct
    FROM typed_subscribers WHERE total_charges IS NOT NULL AND tenure <= 12 AND senior_citizen IN (0, 1)
    WINDOW own AS (PARTITION BY senior_citizen))
SELECT segment, attribute, level, count(*) AS customers, 100 * count(*) / max(size) AS level_pct,
    max(segment_pct) AS segment_pct, max(spend_pct) AS spend_pct
FROM (UNPIVOT kept ON gender, contract, paperless_billing, payment_method, churn INTO NAME attribute VALUE level)
GROUP BY ALL
