-- uses: gather_draws, rt_window_estimate
WITH medians AS (
    SELECT task_id, reference_date AS infection_date, median(value) AS rt_median
    FROM gather_draws
    WHERE _variable = 'Rt' AND isfinite(value)
    GROUP BY ALL
)
SELECT
    task_id, count(*) AS n_days, avg(rt_median - rt_mean) AS mean_difference,
    avg(abs(rt_median - rt_mean)) AS mean_abs_difference,
    max(abs(rt_median - rt_mean)) AS max_abs_difference
FROM medians JOIN rt_window_estimate USING (task_id, infection_date)
GROUP BY ALL
