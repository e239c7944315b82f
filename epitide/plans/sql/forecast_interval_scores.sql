-- uses: posterior_intervals, later_truths
WITH scored AS (
    SELECT
        *,
        greatest(_lower - truth, truth - _upper) AS beyond,
        if(beyond < 1e-6, 0, beyond) AS miss
    FROM posterior_intervals JOIN later_truths USING (task_id, reference_date)
    WHERE _variable = 'pp_nowcast_cases'
)
SELECT
    model, disease, days_ahead, _width AS width,
    count(*) AS n_scored,
    avg((miss = 0)::INT) AS coverage,
    avg(_upper - _lower + 2 * miss / (1 - _width)) AS interval_score,
    avg(abs(truth - value)) AS mean_abs_error
FROM scored
GROUP BY ALL
