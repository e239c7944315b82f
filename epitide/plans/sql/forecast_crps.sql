-- uses: gather_draws, later_truths
WITH predictions AS (
    SELECT task_id, reference_date, list(value) AS draws
    FROM gather_draws
    WHERE _variable = 'pp_nowcast_cases' AND isfinite(value)
    GROUP BY ALL
),
scored AS (
    SELECT
        task_id, reference_date, days_ahead, truth, len(draws) AS n_draws,
        list_avg([abs(x - truth) - list_avg([abs(x - y) FOR y IN draws]) / 2 FOR x IN draws]) AS crps
    FROM predictions JOIN later_truths USING (task_id, reference_date)
)
SELECT * REPLACE (if(crps < 1e-9, 0, crps) AS crps) FROM scored
