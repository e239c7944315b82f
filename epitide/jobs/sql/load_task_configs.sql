-- uses: config_objects, valid_configs
SELECT
    path,
    v.config IS NOT NULL AS valid,
    texts['$.job_id'] AS job_id,
    texts['$.task_id'] AS task_id,
    texts['$.disease'] AS disease,
    texts['$.geo_value'] AS geo_value,
    texts['$.report_date'] AS report_date,
    integers['$.horizon'] AS horizon,
    [
        numbers['$.quantile_width[' || k || ']']
        FOR k IN range(json_array_length(v.config, '$.quantile_width')::BIGINT)
    ] AS quantile_width,
    texts['$.parameters.as_of_date'] AS as_of_date,
    numbers['$.priors.rt.sd'] AS rt_prior_sd,
    integers['$.sampler_opts.iter_sampling'] AS iter_sampling,
    texts['$.exclusions.path'] AS exclusions_path,
    texts['$.output_container'] AS output_container
FROM config_objects LEFT JOIN valid_configs v USING (path)
