SELECT *, coalesce(death_date, stop_date) - start_date AS days
FROM patient_conditions JOIN patients USING (patient_id) WHERE days IS NOT NULL
