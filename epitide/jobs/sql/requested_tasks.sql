-- The requested series as tasks with the default settings.
-- uses: requested_series, valid_requests
SELECT
    request_id, s.task_id, s.job_id, s.geo_value, s.disease, s.report_date,
    min_reference_date, max_reference_date,
    14 AS horizon,
    MAP {'COVID-19': 10, 'Influenza': 10, 'RSV': 5} AS low_case_count_thresholds,
    {'path': exclusions_path} AS exclusions,
    {
        'as_of_date': r.as_of_date::VARCHAR,
        'generation_interval': {'path': 'parameter_pmfs.parquet'},
        'delay_interval': {'path': 'parameter_pmfs.parquet'},
        'right_truncation': {'path': 'parameter_pmfs.parquet'}
    } AS parameters,
    {'rt': {'mean': 1::DOUBLE, 'sd': 0.2::DOUBLE}} AS priors,
    {
        'cores': 1, 'chains': 1, 'iter_warmup': 50, 'iter_sampling': 50, 'max_treedepth': 12,
        'adapt_delta': 0.99
    } AS sampler_opts
FROM requested_series s JOIN valid_requests r USING (request_id)
