-- The job requests that can be carried out, with real dates and with defaults filled in.
SELECT
    * REPLACE (
        try_cast(report_date AS DATE) AS report_date,
        coalesce(try_cast(production_date AS DATE), requested_at::DATE) AS production_date,
        coalesce(facility_active_proportion, 0.94) AS facility_active_proportion
    ),
    requested_at::DATE AS as_of_date
FROM job_requests r
WHERE r.job_id <> ''
    AND try_cast(r.report_date AS DATE)::VARCHAR = r.report_date
    AND try_cast(r.production_date AS DATE)::VARCHAR IS NOT DISTINCT FROM r.production_date
    AND coalesce(r.facility_active_proportion, 0.94) BETWEEN 0 AND 1
    AND isnan(r.facility_active_proportion) IS NOT TRUE
