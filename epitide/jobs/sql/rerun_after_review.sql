-- uses: review_points as outlier_points, generate_rerun_configs as requested_series
-- uses: requested_tasks as tasks, task_outcomes
SELECT
    request_id, geo_value, disease, job_id, report_date, status, n_excluded, low_case_count, rt_mean
FROM tasks JOIN task_outcomes USING (task_id)
