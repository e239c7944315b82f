-- The series of a week's first runs and reruns.
-- uses: generate_task_configs, generate_rerun_configs
SELECT *, 'production' AS kind FROM generate_task_configs
UNION ALL BY NAME
SELECT *, 'rerun' AS kind FROM generate_rerun_configs
