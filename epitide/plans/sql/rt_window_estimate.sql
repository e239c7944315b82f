-- uses: tasks, infection_pressure, model_input_pmfs
WITH sums AS (
    SELECT
        task_id,
        reference_date,
        count(nowcast + pressure) OVER week AS days_used,
        coalesce(sum(if(pressure IS NULL, NULL, nowcast)) OVER week, 0) AS cases,
        coalesce(sum(if(nowcast IS NULL, NULL, pressure)) OVER week, 0) AS force
    FROM infection_pressure
    WINDOW week AS (PARTITION BY task_id ORDER BY reference_date ROWS 6 PRECEDING)
)
SELECT
    task_id,
    reference_date,
    reference_date - floor(list_sum([delay[k + 1] * k FOR k IN range(len(delay))]) + 0.5)::INT
        AS infection_date,
    days_used,
    pow(priors.rt.mean / priors.rt.sd, 2) + cases AS shape,
    priors.rt.mean / pow(priors.rt.sd, 2) + force AS rate,
    shape / rate AS rt_mean,
    sqrt(shape) / rate AS rt_sd
FROM sums JOIN tasks USING (task_id) JOIN model_input_pmfs USING (task_id)
WHERE reference_date >= min_reference_date + 7
