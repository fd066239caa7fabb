SELECT condition_code, description, count(*) AS episodes, (sum(count(*)) OVER w)::BIGINT AS code_episodes,
    count(description) OVER w AS description_count, description_count > 1 AS has_conflict,
    condition_code || ' - ' || description AS unified_label
FROM patient_conditions WHERE condition_code IS NOT NULL GROUP BY condition_code, description
WINDOW w AS (PARTITION BY condition_code) QUALIFY code_episodes > 1
