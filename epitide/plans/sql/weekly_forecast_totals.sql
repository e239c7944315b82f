-- uses: tasks, gather_draws
WITH totals AS (
    SELECT
        task_id, max_reference_date, _draw,
        ceil((reference_date - max_reference_date) / 7)::INT AS weeks_ahead,
        sum(value) AS total
    FROM gather_draws JOIN tasks USING (task_id)
    WHERE _variable = 'pp_nowcast_cases' AND isfinite(value) AND reference_date IS NOT NULL
    GROUP BY ALL
    HAVING count(*) = 7
)
SELECT
    task_id, weeks_ahead, max_reference_date + 7 * weeks_ahead AS week_end,
    count(*) AS n_draws,
    quantile_cont(total, 0.5) AS total_median,
    quantile_cont(total, 0.025) AS total_lower,
    quantile_cont(total, 0.975) AS total_upper
FROM totals
GROUP BY ALL
