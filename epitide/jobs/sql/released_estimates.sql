-- uses: tasks, upsert_current_estimates, review_exclusions_by_decision, low_case_count_flag
SELECT
    e.geo_value, e.disease, e.report_date, task_id, e.reference_date,
    if(NOT low_case_count, e.rt_median, NULL) AS rt_median,
    if(NOT low_case_count, e.p_growing, NULL) AS p_growing,
    CASE
        WHEN coalesce(low_case_count, true) THEN 'Not Estimated'
        WHEN e.p_growing > 0.75 THEN 'Growing'
        WHEN e.p_growing < 0.25 THEN 'Declining'
        ELSE 'Not Changing'
    END AS category
FROM upsert_current_estimates e
JOIN tasks USING (task_id)
LEFT JOIN low_case_count_flag USING (task_id)
WHERE e.reference_date = max_reference_date AND NOT EXISTS (
    FROM review_exclusions_by_decision x
    WHERE kind = 'state' AND x.report_date = e.report_date AND x.disease = e.disease
        AND x.state = e.geo_value
)
