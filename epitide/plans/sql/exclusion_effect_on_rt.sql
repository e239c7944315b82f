-- uses: tasks_both_ways as tasks, task_outcomes
SELECT
    a.task_id[2:] AS task_id, a.n_excluded,
    a.rt_mean AS rt_with, b.rt_mean AS rt_without, a.rt_mean / b.rt_mean AS rt_ratio,
    a.low_case_count AS low_count_with, b.low_case_count AS low_count_without
FROM task_outcomes a JOIN task_outcomes b ON b.task_id = '-' || a.task_id[2:]
WHERE a.n_excluded > 0 AND a.rt_mean IS NOT NULL
