-- The distinct days that each task's outlier file lists for its series.
-- uses: tasks, outlier_points
SELECT DISTINCT t.task_id, p.reference_date
FROM tasks t
JOIN outlier_points p
    ON p.path = t.exclusions.path AND p.state = t.geo_value
    AND p.disease = t.disease AND p.report_date = t.report_date
WHERE p.reference_date IS NOT NULL
