-- uses: task_case_series, listed_days
SELECT
    s.task_id, s.reference_date, report_date, disease, geo_value,
    if(l.task_id IS NULL, s.confirm, NULL) AS confirm,
    l.task_id IS NOT NULL AS excluded
FROM task_case_series s
LEFT JOIN listed_days l ON l.task_id = s.task_id AND l.reference_date = s.reference_date
