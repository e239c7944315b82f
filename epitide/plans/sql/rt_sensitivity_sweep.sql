-- uses: ready_tasks, infection_pressure
WITH settings AS (
    SELECT *, unnest([0.1, 0.2, 0.5, 1.0])::DOUBLE AS prior_sd
    FROM (
        SELECT task_id, max_reference_date, priors.rt.mean AS m, unnest([3, 7, 14]) AS window_days
        FROM ready_tasks
    )
),
posteriors AS (
    SELECT
        s.task_id, window_days, prior_sd,
        count(nowcast) AS days_used,
        pow(m / prior_sd, 2) + coalesce(sum(nowcast), 0) AS shape,
        m / pow(prior_sd, 2) + coalesce(sum(pressure), 0) AS rate
    FROM settings s
    LEFT JOIN (FROM infection_pressure WHERE nowcast + pressure IS NOT NULL) p
        ON p.task_id = s.task_id AND reference_date > max_reference_date - window_days
    GROUP BY s.task_id, window_days, prior_sd, m
)
SELECT task_id, window_days, prior_sd, days_used, shape / rate AS rt_mean, sqrt(shape) / rate AS rt_sd
FROM posteriors
