-- uses: numeric_observations
WITH pairs AS (
    SELECT patient_id, obs_date, h.reading::DOUBLE AS height_cm, w.reading::DOUBLE AS weight_kg,
        (height_cm * 1000000)::HUGEINT AS h_millionths, (weight_kg * 1000000)::HUGEINT AS w_millionths,
        ((200000000000 * w_millionths + h_millionths * h_millionths) // (2 * h_millionths * h_millionths)) / 10 AS bmi
    FROM numeric_observations h JOIN numeric_observations w USING (patient_id, obs_date)
    WHERE h.description = 'Body Height' AND h.obs_units = 'cm' AND h.reading > 0
        AND w.description = 'Body Weight' AND w.obs_units = 'kg' AND w.reading > 0)
SELECT patient_id, obs_date, height_cm, weight_kg, bmi,
    CASE WHEN bmi < 18.5 THEN 'Underweight' WHEN bmi < 25 THEN 'Healthy Weight' WHEN bmi < 30 THEN 'Overweight'
         WHEN bmi < 40 THEN 'Obesity' ELSE 'Class 3 Obesity' END AS bmi_class,
    bmi_class <> 'Healthy Weight' AS is_anomaly,
    coalesce(abs(bmi - avg(bmi) OVER ()) <= 3 * stddev_samp(bmi) OVER () + 1e-12, false) AS within_limits
FROM pairs
