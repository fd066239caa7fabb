-- uses: wellbeing_scores
WITH quarters AS (
    SELECT patient_id, quarter(obs_date) AS number, avg(score) AS mean,
        CASE WHEN mean < 7 THEN 'FRACO' WHEN mean < 10 THEN 'INSUFICIENTE' WHEN mean < 14 THEN 'SUFICIENTE'
             WHEN mean < 17 THEN 'BOM' WHEN mean < 19 THEN 'MUITO BOM' ELSE 'EXCELENTE' END AS label
    FROM wellbeing_scores WHERE obs_date IS NOT NULL GROUP BY patient_id, number)
SELECT patient_id, max(label) FILTER (number = 1) AS quarter_1, max(label) FILTER (number = 2) AS quarter_2,
    max(label) FILTER (number = 3) AS quarter_3, max(label) FILTER (number = 4) AS quarter_4,
    count(*) FILTER (mean < 10) >= 2 AS often_low
FROM quarters GROUP BY patient_id
