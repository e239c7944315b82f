-- For each task and day, the last count reported for it, if that came after the task.
-- uses: tasks, all_series
WITH latest AS (
    FROM all_series
    WHERE confirm IS NOT NULL
    QUALIFY report_date = max(report_date) OVER (PARTITION BY geo_value, disease, reference_date)
)
SELECT
    task_id, reference_date, (reference_date - max_reference_date)::INT AS days_ahead,
    confirm AS truth
FROM tasks t JOIN latest USING (geo_value, disease)
WHERE latest.report_date > t.report_date
