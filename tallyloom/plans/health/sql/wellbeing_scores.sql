-- uses: numeric_observations
SELECT patient_id, obs_date, reading AS score,
    CASE WHEN score < 7 THEN 'FRACO' WHEN score < 10 THEN 'INSUFICIENTE' WHEN score < 14 THEN 'SUFICIENTE'
         WHEN score < 17 THEN 'BOM' WHEN score < 19 THEN 'MUITO BOM' ELSE 'EXCELENTE' END AS band
FROM numeric_observations WHERE description = 'Wellbeing Score' AND reading BETWEEN 0 AND 20
