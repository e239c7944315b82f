-- uses: tasks, outlier_points, task_case_series, parameter_lookup
WITH failed AS (
    SELECT task_id, parameter, status AS failure
    FROM parameter_lookup
    WHERE status NOT IN ('ok', 'not_specified')
    QUALIFY row_number() OVER (
        PARTITION BY task_id
        ORDER BY list_position(['generation_interval', 'delay', 'right_truncation'], parameter)
    ) = 1
),
judged AS (
    SELECT
        task_id, job_id, parameter, failure,
        CASE
            WHEN disease NOT IN ('COVID-19', 'Influenza', 'RSV', 'test') THEN 'unknown_disease'
            WHEN task_id NOT IN (SELECT task_id FROM task_case_series) THEN 'empty_return'
            WHEN exclusions.path IS NOT NULL
                AND exclusions.path NOT IN (SELECT path FROM outlier_points) THEN 'file_not_found'
            WHEN parameters.generation_interval.path IS NULL THEN 'Missing_GI'
            WHEN failure IS NOT NULL THEN failure
            WHEN sampler_opts.cores IS NULL OR sampler_opts.chains IS NULL
                OR sampler_opts.iter_warmup IS NULL OR sampler_opts.iter_sampling IS NULL
                OR sampler_opts.max_treedepth IS NULL OR sampler_opts.adapt_delta IS NULL
                THEN 'missing_sampler_keys'
            WHEN priors.rt.mean > 0 AND isfinite(priors.rt.mean)
                AND priors.rt.sd > 0 AND isfinite(priors.rt.sd)
                AND horizon >= 0 AND sampler_opts.iter_warmup >= 0
                AND sampler_opts.chains >= 1 AND sampler_opts.iter_sampling >= 1 THEN 'ready'
            ELSE 'failing_fit'
        END AS status
    FROM tasks LEFT JOIN failed USING (task_id)
)
SELECT task_id, job_id, status, if(status = failure, parameter, NULL) AS failed_parameter
FROM judged
