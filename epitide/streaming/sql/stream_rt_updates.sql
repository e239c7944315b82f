-- uses: task_outcomes
SELECT task_id, status, n_days, rt_mean, rt_sd FROM task_outcomes
