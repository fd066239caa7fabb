-- uses: patient_ages
WITH bins AS (SELECT unnest(range(100))::INTEGER AS bin, *
    FROM (SELECT min(age) AS lo, max(age) AS hi FROM patient_ages))
SELECT bin, lo + bin * (hi - lo) / 100 AS lower_edge, lo + (bin + 1) * (hi - lo) / 100 AS upper_edge,
    (SELECT count(*) FROM patient_ages WHERE bin = if(age = hi, 99, 100 * (age - lo) // (hi - lo))) AS patient_count
FROM bins WHERE lo IS NOT NULL
