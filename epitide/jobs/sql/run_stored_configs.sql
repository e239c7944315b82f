-- uses: stored_tasks as tasks, stored_points as outlier_points, task_outcomes, load_task_configs
SELECT
    path,
    CASE WHEN NOT valid THEN 'Bad_config' WHEN status = 'ready' THEN 'success' ELSE 'Run_failed' END
        AS outcome,
    c.job_id, c.task_id, n_excluded, low_case_count, rt_mean
FROM load_task_configs c LEFT JOIN task_outcomes o ON o.task_id = c.path
