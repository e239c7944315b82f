-- uses: tasks, task_window_days, model_input_pmfs, apply_point_exclusions
SELECT
    task_id,
    reference_date,
    confirm,
    (max_reference_date - reference_date)::INT AS lag_days,
    if(lag_days < len(right_truncation), list_sum(right_truncation[1:lag_days + 1]), 1)
        AS reported_share,
    if(confirm < 0, 0, confirm) / nullif(reported_share, 0) AS nowcast
FROM task_window_days
JOIN tasks USING (task_id)
JOIN model_input_pmfs USING (task_id)
LEFT JOIN apply_point_exclusions USING (task_id, reference_date)
