-- uses: renewal_forecast, smoothed_growth_rate, later_truths
WITH baselines AS (
    SELECT task_id, disease, smoothed AS baseline
    FROM smoothed_growth_rate JOIN task_configs USING (task_id)
    WHERE reference_date = max_reference_date AND smoothed IS NOT NULL
)
SELECT
    b.disease, f.days_ahead, count(*) AS n_scored, avg(expected_cases - truth) AS bias,
    avg(abs(expected_cases - truth)) AS forecast_error, avg(abs(baseline - truth)) AS baseline_error
FROM renewal_forecast f
JOIN baselines b USING (task_id)
JOIN later_truths USING (task_id, reference_date)
WHERE expected_cases IS NOT NULL
GROUP BY ALL
