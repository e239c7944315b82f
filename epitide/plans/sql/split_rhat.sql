-- uses: draw_values
WITH ranked AS (
    SELECT
        *,
        row_number() OVER (PARTITION BY task_id, _variable, time, _chain ORDER BY _iteration) AS k,
        count(*) OVER (PARTITION BY task_id, _variable, time, _chain) AS chain_length
    FROM draw_values
    WHERE isfinite(value)
),
lengths AS (SELECT task_id, _variable, time, min(chain_length) // 2 AS n FROM ranked GROUP BY ALL),
halves AS (
    SELECT
        task_id, _variable, time, n,
        avg(value) AS mean, var_samp(value) AS variance, count(DISTINCT value) > 1 AS varies
    FROM ranked JOIN lengths USING (task_id, _variable, time)
    WHERE k <= 2 * n AND n >= 2
    GROUP BY task_id, _variable, time, n, _chain, k <= n
),
measured AS (
    SELECT
        task_id, _variable, time,
        sqrt(((n - 1) / n * avg(variance) + var_samp(mean)) / avg(variance)) AS rhat
    FROM halves
    GROUP BY task_id, _variable, time, n
    HAVING bool_or(varies)
)
SELECT task_id, _variable, time, coalesce(n, 0) AS half_length, rhat
FROM (SELECT DISTINCT task_id, _variable, time FROM draw_values)
LEFT JOIN lengths USING (task_id, _variable, time)
LEFT JOIN measured USING (task_id, _variable, time)
