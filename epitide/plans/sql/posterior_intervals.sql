-- The median and central interval of every quantity and time, for each of the task's widths.
-- uses: tasks, gather_draws
WITH widths AS (
    SELECT DISTINCT task_id, geo_value, model, disease, unnest(quantile_width) AS _width FROM tasks
),
cells AS (
    SELECT task_id, _variable, time, reference_date, list(value ORDER BY value) AS x
    FROM gather_draws
    WHERE isfinite(value)
    GROUP BY ALL
),
interpolated AS (
    SELECT
        *,
        [level * (len(x) - 1) + 1 FOR level IN [0.5, (1 - _width) / 2, (1 + _width) / 2]] AS ranks,
        [
            x[floor(r)::INT] + (r - floor(r)) * (x[ceil(r)::INT] - x[floor(r)::INT]) FOR r IN ranks
        ] AS raw,
        [if(abs(q) < 1e-12, 0, q) FOR q IN raw] AS found
    FROM cells JOIN widths USING (task_id)
    WHERE _width > 0 AND _width < 1
)
SELECT
    task_id, _variable, time, reference_date, _width,
    found[1] AS value, found[2] AS _lower, found[3] AS _upper,
    'median' AS _point, 'qi' AS _interval, geo_value, model, disease
FROM interpolated
