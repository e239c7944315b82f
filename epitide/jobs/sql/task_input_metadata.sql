-- The rows of task_metadata_records without what depends on the run: output paths and time.
SELECT
    task_id, job_id, model, disease, geo_value,
    report_date::VARCHAR AS report_date,
    production_date::VARCHAR AS production_date,
    min_reference_date::VARCHAR AS min_reference_date,
    max_reference_date::VARCHAR AS max_reference_date,
    coalesce(data.path, '') AS data_path,
    coalesce(exclusions.path, '') AS exclusions_path,
    coalesce(exclusions.blob_storage_container, '') AS exclusions_blob_container,
    if(disease = 'test', 10, low_case_count_thresholds[disease]) AS low_case_count_threshold
FROM task_configs
