WITH named AS (
    SELECT
        task_id,
        job_id,
        unnest(['data', 'exclusions', 'generation_interval', 'delay_interval', 'right_truncation'])
            AS role,
        unnest([
            data, exclusions, parameters.generation_interval, parameters.delay_interval,
            parameters.right_truncation
        ]) AS file
    FROM task_configs
)
SELECT
    job_id,
    coalesce(file.blob_storage_container, '') AS container,
    file.path AS path,
    '/input/' || file.path AS local_path,
    list_sort(list(DISTINCT role)) AS roles,
    count(DISTINCT task_id) AS n_tasks
FROM named
WHERE file.path IS NOT NULL
GROUP BY ALL
