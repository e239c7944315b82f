-- uses: load_task_configs
SELECT
    job_id, task_id, path, disease, geo_value, report_date, horizon,
    count(*) OVER (PARTITION BY job_id, task_id) AS n_files
FROM load_task_configs JOIN stored_files USING (path)
WHERE valid
QUALIFY row_number() OVER (PARTITION BY job_id, task_id ORDER BY modified_at DESC, path DESC) = 1
