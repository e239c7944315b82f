-- The series of fitted tasks after exclusions, at the times that their draws have for each day.
-- uses: tasks, gather_draws, apply_point_exclusions
SELECT
    task_id, 'processed_obs_data' AS _variable, time, reference_date, confirm::DOUBLE AS value,
    t.geo_value, t.model, t.disease
FROM apply_point_exclusions
JOIN tasks t USING (task_id)
LEFT JOIN (SELECT DISTINCT task_id, reference_date, time FROM gather_draws)
    USING (task_id, reference_date)
WHERE task_id IN (SELECT task_id FROM fit_draws)
