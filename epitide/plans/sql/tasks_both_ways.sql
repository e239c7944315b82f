-- Each task that names an outlier file, once as it is ('+') and once without the file ('-').
SELECT * REPLACE ('+' || task_id AS task_id) FROM task_configs WHERE exclusions.path IS NOT NULL
UNION ALL
SELECT * REPLACE ('-' || task_id AS task_id, NULL AS exclusions) FROM task_configs t
WHERE t.exclusions.path IS NOT NULL
