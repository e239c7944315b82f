-- uses: tasks, task_window_days, task_case_series
SELECT
    t.task_id,
    t.job_id,
    count(w.reference_date) AS expected_days,
    count(s.reference_date) AS observed_days,
    coalesce(
        list(w.reference_date ORDER BY w.reference_date)
            FILTER (w.reference_date IS NOT NULL AND s.reference_date IS NULL),
        []
    ) AS missing_dates,
    CASE
        WHEN observed_days = 0 THEN 'empty_return'
        WHEN observed_days < expected_days THEN 'incomplete_return'
        ELSE 'complete'
    END AS status
FROM tasks t
LEFT JOIN task_window_days w ON w.task_id = t.task_id
LEFT JOIN task_case_series s ON s.task_id = w.task_id AND s.reference_date = w.reference_date
GROUP BY t.task_id, t.job_id
