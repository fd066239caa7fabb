-- uses: episode_lengths
SELECT count(*) AS episodes, round(avg(days))::BIGINT AS mean_days,
    if(mean_days > 365, floor(mean_days / 365.25)::INTEGER, NULL) AS mean_years, mean_days >= 731 AS is_chronic,
    count(years) AS chronic_episodes, count(DISTINCT patient_id) FILTER (days >= 731) AS chronic_patients,
    min(years) AS min_years, max(years) AS max_years, avg(years) AS avg_years
FROM (SELECT *, if(days >= 731, floor(days / 365.25)::INTEGER, NULL) AS years FROM episode_lengths)
