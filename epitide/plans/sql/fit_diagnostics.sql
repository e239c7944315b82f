-- uses: tasks, sampler_diagnostics, split_rhat, low_case_count_flag
WITH agreement AS (
    SELECT
        task_id, avg((rhat > 1.05)::INT) AS p_high_rhat, count(*) FILTER (rhat > 1.05) AS n_high_rhat
    FROM split_rhat
    GROUP BY task_id
)
SELECT
    task_id,
    unnest([
        'mean_accept_stat', 'p_divergent', 'n_divergent', 'p_max_treedepth', 'p_high_rhat',
        'n_high_rhat', 'diagnostic_flag', 'low_case_count_flag'
    ]) AS diagnostic,
    unnest([
        mean_accept_stat, p_divergent, n_divergent, p_max_treedepth, p_high_rhat,
        coalesce(n_high_rhat, 0),
        (
            mean_accept_stat < 0.1 OR p_divergent > 0.0075 OR p_max_treedepth > 0.05
            OR p_high_rhat > 0.0075
        )::DOUBLE,
        low_case_count::DOUBLE
    ]) AS value,
    job_id, disease, geo_value, model
FROM tasks
LEFT JOIN sampler_diagnostics USING (task_id)
LEFT JOIN agreement USING (task_id)
LEFT JOIN low_case_count_flag USING (task_id)
WHERE task_id IN (SELECT task_id FROM fit_draws)
