-- uses: config_objects
WITH objects(prefix, known) AS (
    VALUES
        ('', [
            'task_id', 'job_id', 'disease', 'geo_value', 'geo_type', 'report_date',
            'production_date', 'min_reference_date', 'max_reference_date', 'seed', 'horizon',
            'model', 'config_version', 'quantile_width', 'low_case_count_thresholds', 'data',
            'exclusions', 'parameters', 'priors', 'sampler_opts', 'output_container'
        ]),
        ('data.', ['path', 'blob_storage_container', 'report_date', 'reference_date']),
        ('exclusions.', ['path', 'blob_storage_container']),
        ('parameters.', [
            'as_of_date', 'generation_interval', 'delay_interval', 'right_truncation'
        ]),
        ('parameters.generation_interval.', ['path', 'blob_storage_container']),
        ('parameters.delay_interval.', ['path', 'blob_storage_container']),
        ('parameters.right_truncation.', ['path', 'blob_storage_container'])
),
compared AS (
    SELECT path, prefix, known, json_keys(config, rtrim('$.' || prefix, '.')) AS present
    FROM config_objects JOIN objects ON config IS NOT NULL
)
SELECT path, 'unreadable' AS finding, '' AS property FROM config_objects WHERE config IS NULL
UNION
SELECT path, 'unknown', prefix || name
FROM (SELECT *, unnest(present) AS name FROM compared)
WHERE NOT list_contains(known, name)
UNION
SELECT path, if(name IN ('exclusions', 'output_container'), 'optional_missing', 'missing'), name
FROM (SELECT *, unnest(known) AS name FROM compared WHERE prefix = '')
WHERE NOT list_contains(present, name)
