SELECT row_number() OVER (ORDER BY count(*) DESC, condition_code NULLS LAST, description NULLS LAST)::INTEGER AS place,
    condition_code, description, count(*) AS episodes, count(DISTINCT patient_id) AS patient_count
FROM patient_conditions GROUP BY condition_code, description QUALIFY place <= 15
