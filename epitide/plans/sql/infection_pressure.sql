-- uses: truncation_nowcast, model_input_pmfs
WITH weights AS (
    SELECT
        task_id,
        (generate_subscripts(generation_interval, 1) - 1)::INT AS s,
        unnest(generation_interval) AS w
    FROM model_input_pmfs
),
sums AS (
    SELECT task_id, n.reference_date + s AS day, sum(w) AS weight, sum(w * nowcast) AS weighted
    FROM truncation_nowcast n JOIN weights USING (task_id)
    WHERE s >= 1 AND nowcast IS NOT NULL
    GROUP BY ALL
)
SELECT
    n.task_id, reference_date, nowcast, coalesce(sums.weight, 0) AS weight,
    weighted / nullif(sums.weight, 0) AS pressure
FROM truncation_nowcast n LEFT JOIN sums ON sums.task_id = n.task_id AND day = reference_date
