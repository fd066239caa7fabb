-- uses: typed_jobs
SELECT job_id, workshop, brand, car_model, immobilized, kms, repair_time, delay_days, creation_date, appraisal_date,
    authorization_date, scheduled_date, towing_date, start_date, end_date, parts_estimate, body_labour_estimate,
    paint_labour_estimate, paint_material_estimate, extra_material_estimate, total_estimate, body_hours, paint_hours,
    body_hours_estimate, paint_hours_estimate
FROM typed_jobs WHERE parts_estimate <= 10000 AND body_labour_estimate <= 10000
