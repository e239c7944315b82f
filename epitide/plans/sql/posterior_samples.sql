-- uses: tasks, gather_draws, observation_rows
SELECT
    task_id, _variable, time, reference_date, _draw, _chain, _iteration, value, geo_value, model,
    disease
FROM gather_draws JOIN tasks USING (task_id)
UNION ALL BY NAME
SELECT * FROM observation_rows
