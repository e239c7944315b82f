-- uses: upsert_current_estimates
WITH pairs AS (
    SELECT
        geo_value, disease, later.report_date, later.task_id, earlier.task_id AS previous_task_id,
        abs(later.rt_median - earlier.rt_median) AS raw, if(raw < 1e-12, 0, raw) AS change
    FROM upsert_current_estimates later
    JOIN upsert_current_estimates earlier USING (geo_value, disease, reference_date)
    WHERE later.report_date - earlier.report_date = 7
)
SELECT
    geo_value, disease, report_date, task_id, previous_task_id,
    count(*) AS n_days, avg(change) AS mean_abs_change, max(change) AS max_abs_change
FROM pairs
GROUP BY ALL
