-- The task that a week's release shows for each series, with the figures that need no draws.
-- uses: weekly_series as requested_series, requested_tasks as tasks, task_outcomes
-- uses: review_exclusions_by_decision
WITH winners AS (
    SELECT s.geo_value, s.disease, s.report_date, request_id, s.job_id, s.kind, o.*
    FROM requested_series s
    JOIN task_outcomes o USING (task_id)
    JOIN job_requests r USING (request_id)
    WHERE status = 'ready' AND r.output_container = 'rt-release'
    QUALIFY row_number() OVER (
        PARTITION BY s.geo_value, s.disease, s.report_date
        ORDER BY s.kind = 'rerun' DESC, requested_at DESC, request_id DESC
    ) = 1
)
SELECT
    geo_value, disease, report_date, request_id, job_id, kind, n_excluded, low_case_count,
    if(low_case_count, NULL, rt_mean) AS rt_mean
FROM winners w
ANTI JOIN review_exclusions_by_decision e
    ON e.kind = 'state' AND e.state = w.geo_value
    AND e.disease = w.disease AND e.report_date = w.report_date
