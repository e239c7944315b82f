-- uses: valid_requests
WITH lists AS (
    SELECT
        *,
        [trim(entry, ' ') FOR entry IN string_split(state, ',')] AS states,
        [trim(entry, ' ') FOR entry IN string_split(disease, ',')] AS diseases,
        [trim(entry, ' ') FOR entry IN string_split(coalesce(task_exclusions, ''), ',')] AS left_out,
        unnest(['COVID-19', 'Influenza', 'RSV']) AS candidate
    FROM valid_requests
    WHERE kind = 'production'
)
SELECT
    request_id, geo_value, candidate AS disease, job_id, geo_type, report_date, production_date,
    report_date - 56 AS min_reference_date, report_date - 1 AS max_reference_date, as_of_date,
    'gold/' || report_date || '.parquet' AS data_path, facility_active_proportion,
    concat_ws('_', request_id, geo_value, candidate) AS task_id
FROM lists JOIN jurisdictions ON state = 'all' OR list_contains(states, geo_value)
WHERE (lists.disease = 'all' OR list_contains(diseases, candidate))
    AND NOT list_contains(left_out, geo_value || ':' || candidate)
