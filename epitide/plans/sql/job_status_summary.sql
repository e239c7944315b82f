-- uses: task_status, task_completeness, low_case_count_flag
SELECT
    s.job_id,
    s.status,
    count(*) AS n_tasks,
    count(*) FILTER (c.status = 'incomplete_return') AS n_incomplete,
    count(*) FILTER (low_case_count) AS n_low_count,
    min(task_id) AS example_task_id
FROM task_status s
JOIN task_completeness c USING (task_id)
LEFT JOIN low_case_count_flag USING (task_id)
GROUP BY s.job_id, s.status
