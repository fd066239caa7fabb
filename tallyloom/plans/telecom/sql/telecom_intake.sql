-- uses: typed_subscribers
SELECT customer_id, if(total_charges IS NULL, 'quarantined', 'kept') AS outcome,
    senior_citizen::VARCHAR AS senior_citizen,
    tenure, if(isnan(monthly_charges), NULL, monthly_charges) AS monthly_charges, total_charges, churn
FROM typed_subscribers
