-- uses: posterior_samples, posterior_summaries, fit_diagnostics
SELECT
    task_id, job_id, geo_value, disease,
    (SELECT count(*) FROM posterior_samples s WHERE s.task_id = d.task_id) AS n_samples,
    (SELECT count(*) FROM posterior_summaries s WHERE s.task_id = d.task_id) AS n_summaries,
    count(*) AS n_diagnostics,
    (SELECT max(_draw) FROM posterior_samples s WHERE s.task_id = d.task_id) AS n_draws,
    max(value) FILTER (diagnostic = 'diagnostic_flag') AS diagnostic_flag,
    max(value) FILTER (diagnostic = 'low_case_count_flag') AS low_case_count_flag
FROM fit_diagnostics d
GROUP BY task_id, job_id, geo_value, disease
