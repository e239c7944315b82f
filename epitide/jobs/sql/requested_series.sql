-- The series that requests ask for: by production requests, unless a statement says otherwise.
-- uses: generate_task_configs
SELECT *, NULL::VARCHAR AS exclusions_path FROM generate_task_configs
