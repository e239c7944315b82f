-- uses: tasks, all_series
SELECT task_id, reference_date, job_id, report_date, disease, geo_value, confirm
FROM tasks JOIN all_series USING (report_date, disease, geo_value)
WHERE reference_date BETWEEN min_reference_date AND max_reference_date
