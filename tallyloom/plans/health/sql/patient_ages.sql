SELECT if(years = -1, 0, years) AS age
FROM (SELECT floor((coalesce(death_date, DATE '2020-04-05') - birth_date) / 365.25)::INTEGER AS years FROM patients)
WHERE years IS NOT NULL
