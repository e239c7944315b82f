-- The tasks that can run, with their number of days and their distributions as looked up.
-- uses: tasks, task_status, task_case_series, parameter_lookup
SELECT *
FROM tasks
SEMI JOIN (FROM task_status WHERE status = 'ready') USING (task_id)
JOIN (SELECT task_id, count(*) AS n_days FROM task_case_series GROUP BY task_id) USING (task_id)
JOIN (
    SELECT
        task_id,
        any_value(pmf) FILTER (parameter = 'generation_interval') AS interval_pmf,
        any_value(pmf) FILTER (parameter = 'delay') AS delay_pmf,
        any_value(pmf) FILTER (parameter = 'right_truncation') AS truncation_pmf
    FROM parameter_lookup
    GROUP BY task_id
) USING (task_id)
