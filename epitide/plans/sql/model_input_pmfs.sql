-- uses: ready_tasks
SELECT
    task_id,
    n_days,
    if(interval_pmf[1] = 0, interval_pmf, [0::DOUBLE] || interval_pmf) AS generation_interval,
    coalesce(delay_pmf, [1::DOUBLE]) AS delay,
    truncation_pmf[1:n_days] AS right_truncation
FROM ready_tasks
