-- One row per element of every vector of every draw.
WITH vectors AS (
    SELECT
        task_id, _draw, chain, iteration,
        unnest([
            'expected_nowcast_cases', 'pp_nowcast_cases', 'expected_obs_cases', 'Rt', 'growth_rate'
        ]) AS _variable,
        unnest([reports, imputed_reports, obs_reports, rt, growth]) AS vector
    FROM (
        SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY chain, iteration) AS _draw
        FROM fit_draws
    )
)
SELECT
    task_id, _variable, generate_subscripts(vector, 1)::INT AS time, _draw, chain AS _chain,
    iteration AS _iteration, unnest(vector) AS value
FROM vectors
