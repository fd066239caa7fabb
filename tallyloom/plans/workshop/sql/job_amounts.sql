-- uses: repair_jobs_clean
SELECT job_id, workshop, unnest(['parts', 'body_labour', 'paint_labour', 'paint_material',
    'extra_material']) AS component,
    unnest([parts_estimate, body_labour_estimate, paint_labour_estimate, paint_material_estimate,
            extra_material_estimate]) AS amount
FROM repair_jobs_clean
