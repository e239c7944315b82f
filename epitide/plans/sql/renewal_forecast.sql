-- uses: tasks, truncation_nowcast, model_input_pmfs, task_outcomes
WITH RECURSIVE steps AS (
    SELECT
        task_id, 0 AS days_ahead, horizon, max_reference_date, rt_mean AS rt,
        generation_interval[2:] AS w, newest_first
    FROM (
        SELECT task_id, list(nowcast ORDER BY reference_date DESC) AS newest_first
        FROM truncation_nowcast
        GROUP BY task_id
    )
    JOIN tasks USING (task_id)
    JOIN model_input_pmfs USING (task_id)
    JOIN task_outcomes USING (task_id)
    WHERE rt_mean IS NOT NULL
    UNION ALL
    SELECT * REPLACE (
        days_ahead + 1 AS days_ahead,
        [
            rt * list_sum([w[s] * newest_first[s] FOR s IN generate_series(1, len(w))]) / nullif(
                list_sum([w[s] FOR s IN generate_series(1, len(w)) IF newest_first[s] IS NOT NULL]),
                0
            )
        ] || newest_first AS newest_first
    )
    FROM steps
    WHERE days_ahead < horizon
)
SELECT
    task_id, days_ahead, max_reference_date + days_ahead AS reference_date, rt,
    newest_first[1] AS expected_cases
FROM steps
WHERE days_ahead > 0
