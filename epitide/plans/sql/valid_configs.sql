-- The valid config files. texts, integers and numbers map a JSON path to a value of that type.
-- uses: config_objects
WITH indexed AS (
    SELECT
        c.path, modified_at, any_value(config) AS config,
        map_from_entries(list((fullkey, atom ->> '$')) FILTER (type = 'VARCHAR')) AS texts,
        map_from_entries(
            list((fullkey, try_cast(atom ->> '$' AS INT))) FILTER (type IN ('BIGINT', 'UBIGINT'))
        ) AS integers,
        map_from_entries(
            list((fullkey, try_cast(atom ->> '$' AS DOUBLE)))
                FILTER (type IN ('BIGINT', 'UBIGINT', 'DOUBLE'))
        ) AS numbers
    FROM config_objects c, LATERAL json_tree(config)
    GROUP BY c.path, modified_at
)
SELECT *
FROM indexed
WHERE list_bool_and([
        texts['$.' || name] IS NOT NULL
        FOR name IN [
            'job_id', 'task_id', 'disease', 'geo_value', 'geo_type', 'model', 'config_version',
            'report_date', 'production_date', 'min_reference_date', 'max_reference_date'
        ]
    ])
    AND list_bool_and([
        json_type(config, '$.' || name) IS NOT DISTINCT FROM 'OBJECT'
        FOR name IN ['data', 'parameters', 'priors', 'sampler_opts', 'low_case_count_thresholds']
    ])
    AND integers['$.seed'] IS NOT NULL AND integers['$.horizon'] IS NOT NULL
    AND json_type(config, '$.quantile_width') = 'ARRAY'
    AND coalesce(json_type(config, '$.exclusions'), 'NULL') IN ('NULL', 'OBJECT')
    AND coalesce(json_type(config, '$.output_container'), 'NULL') IN ('NULL', 'VARCHAR')
