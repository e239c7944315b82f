-- uses: tasks, gather_draws
WITH daily AS (
    SELECT task_id, reference_date, median(value) AS rt_median, avg((value > 1)::INT) AS p_growing
    FROM gather_draws
    WHERE _variable = 'Rt' AND isfinite(value) AND reference_date IS NOT NULL
    GROUP BY ALL
),
winners AS (
    FROM tasks
    WHERE output_container = 'rt-release' AND task_id IN (SELECT task_id FROM daily)
    QUALIFY row_number() OVER (
        PARTITION BY geo_value, disease, report_date
        ORDER BY exclusions.path IS NULL, production_date DESC, task_id DESC
    ) = 1
)
SELECT geo_value, disease, report_date, reference_date, task_id, job_id, rt_median, p_growing
FROM winners JOIN daily USING (task_id)
