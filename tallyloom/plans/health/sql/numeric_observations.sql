SELECT *, TRY_CAST(trim(obs_value, ' ') AS DECIMAL(18, 6)) AS reading FROM patient_observations
WHERE patient_id IS NOT NULL AND regexp_full_match(obs_value, ' *-?[0-9]+(\.[0-9]+)? *')
