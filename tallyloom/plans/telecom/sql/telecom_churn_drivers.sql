-- uses: typed_subscribers
WITH used AS (
    SELECT * EXCLUDE (customer_id, tenure, monthly_charges, total_charges, phone, member_no)
        REPLACE (CASE senior_citizen WHEN 0 THEN 'No' WHEN 1 THEN 'Yes'
            ELSE senior_citizen::VARCHAR END AS senior_citizen)
    FROM typed_subscribers WHERE total_charges IS NOT NULL AND churn IS NOT NULL),
levels AS (
    SELECT attribute, level, count(*) AS customers, count(*) FILTER (churn = 'Yes') AS churned
    FROM (UNPIVOT used ON COLUMNS(* EXCLUDE churn) INTO NAME attribute VALUE level) GROUP BY ALL)
SELECT *, 100 * churned / customers AS churn_pct, 100 * churned > 40 * customers AS is_driver,
    row_number() OVER (ORDER BY churned / customers DESC, attribute, level)::INTEGER AS place
FROM levels
