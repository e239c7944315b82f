-- uses: requested_tasks as tasks, task_outcomes
SELECT
    request_id, geo_value, disease, job_id, report_date, status,
    if(status = 'ready', n_days, NULL) AS n_days, low_case_count, rt_mean
FROM tasks JOIN task_outcomes USING (task_id)
