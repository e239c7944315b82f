-- The valid stored configs as tasks. Their ids may repeat, so the path serves as task_id.
-- uses: valid_configs
WITH dated AS (
    SELECT
        *,
        [
            if(text SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(text AS DATE), NULL)
            FOR text IN [
                texts['$.report_date'], texts['$.min_reference_date'], texts['$.max_reference_date']
            ]
        ] AS dates,
        texts['$.disease'] AS disease
    FROM valid_configs
)
SELECT
    path AS task_id,
    texts['$.job_id'] AS job_id,
    disease,
    texts['$.geo_value'] AS geo_value,
    dates[1] AS report_date,
    dates[2] AS min_reference_date,
    dates[3] AS max_reference_date,
    integers['$.horizon'] AS horizon,
    MAP {
        disease: coalesce(
            integers['$.low_case_count_thresholds.' || disease],
            integers['$.low_case_count_thresholds."' || disease || '"']
        )
    } AS low_case_count_thresholds,
    {'path': texts['$.exclusions.path']} AS exclusions,
    {
        'as_of_date': texts['$.parameters.as_of_date'],
        'generation_interval': {'path': texts['$.parameters.generation_interval.path']},
        'delay_interval': {'path': texts['$.parameters.delay_interval.path']},
        'right_truncation': {'path': texts['$.parameters.right_truncation.path']}
    } AS parameters,
    {'rt': {'mean': numbers['$.priors.rt.mean'], 'sd': numbers['$.priors.rt.sd']}} AS priors,
    {
        'cores': integers['$.sampler_opts.cores'],
        'chains': integers['$.sampler_opts.chains'],
        'iter_warmup': integers['$.sampler_opts.iter_warmup'],
        'iter_sampling': integers['$.sampler_opts.iter_sampling'],
        'max_treedepth': integers['$.sampler_opts.max_treedepth'],
        'adapt_delta': numbers['$.sampler_opts.adapt_delta']
    } AS sampler_opts
FROM dated
