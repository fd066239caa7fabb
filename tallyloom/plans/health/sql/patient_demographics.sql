WITH levels AS (
    SELECT attribute, level, count(*) AS patient_count
    FROM (SELECT unnest(['gender', 'ethnicity', 'race']) AS attribute, unnest([gender, ethnicity, race]) AS level
        FROM patients)
    GROUP BY ALL)
SELECT *, 100 * patient_count / (SELECT count(*) FROM patients) AS share_pct,
    patient_count = max(patient_count) OVER w AS is_largest, patient_count = min(patient_count) OVER w AS is_smallest
FROM levels WINDOW w AS (PARTITION BY attribute)
