-- uses: gather_draws, task_case_series, apply_point_exclusions
WITH medians AS (
    SELECT task_id, reference_date, median(value) AS expected
    FROM gather_draws
    WHERE _variable = 'expected_obs_cases' AND isfinite(value)
    GROUP BY ALL
),
compared AS (
    SELECT
        task_id, reference_date, s.confirm AS observed, expected,
        (s.confirm - expected) / sqrt(greatest(expected, 1)) AS residual, excluded
    FROM task_case_series s
    JOIN apply_point_exclusions USING (task_id, reference_date)
    JOIN medians USING (task_id, reference_date)
)
SELECT * REPLACE (if(abs(residual) < 1e-9, 0, residual) AS residual) FROM compared
