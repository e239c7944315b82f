-- Each task's status and headline figures.
-- uses: tasks, task_status, apply_point_exclusions, low_case_count_flag, rt_window_estimate
WITH days AS (
    SELECT task_id, count(*) AS n_days, count(*) FILTER (excluded) AS n_excluded
    FROM apply_point_exclusions
    GROUP BY task_id
),
latest AS (
    SELECT task_id, rt_mean, rt_sd FROM rt_window_estimate JOIN tasks USING (task_id)
    WHERE reference_date = max_reference_date
)
SELECT
    task_id,
    status,
    coalesce(n_days, 0) AS n_days,
    if(status = 'ready', n_excluded, NULL) AS n_excluded,
    if(status = 'ready', low_case_count, NULL) AS low_case_count,
    rt_mean,
    rt_sd
FROM task_status
LEFT JOIN days USING (task_id)
LEFT JOIN low_case_count_flag USING (task_id)
LEFT JOIN latest USING (task_id)
