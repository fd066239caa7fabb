-- uses: wellbeing_scores
SELECT patient_id, count(*) AS score_count, avg(score)::DOUBLE AS mean_score,
    string_agg(band, ',' ORDER BY obs_date NULLS LAST, score) AS bands,
    if(count(*) FILTER (score < 10) >= 2, 'OFF', 'ON') AS standing,
    sum(score) * (SELECT count(*) FROM wellbeing_scores)
        >= (SELECT sum(score) FROM wellbeing_scores) * count(*) AS at_or_above_mean
FROM wellbeing_scores GROUP BY patient_id
