SELECT
    request_id, coalesce(f.path, '') AS path, job_id,
    if(f.path IS NULL, 'no_tasks_found', 'found') AS status
FROM job_requests
LEFT JOIN stored_files f ON job_id <> '' AND ends_with(f.path, '.json') AND contains(f.path, job_id)
WHERE kind = 'submit'
