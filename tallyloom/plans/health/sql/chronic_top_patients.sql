-- uses: episode_lengths
WITH counts AS (
    SELECT patient_id, first_name || ' ' || last_name AS full_name, count(DISTINCT description) AS chronic_conditions
    FROM episode_lengths WHERE days >= 731 GROUP BY ALL)
SELECT row_number() OVER (ORDER BY chronic_conditions DESC, patient_id)::INTEGER AS place, *
FROM counts WHERE chronic_conditions > 0 QUALIFY place <= 10
