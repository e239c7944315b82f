WITH bounded AS (
    SELECT *, min(report_date) OVER day AS first_report, max(report_date) OVER day AS last_report
    FROM facility_counts
    WINDOW day AS (PARTITION BY facility_id, disease, metric, reference_date)
)
SELECT
    facility_id, disease, metric, reference_date,
    min(geo_value) AS geo_value, sum(value)::BIGINT AS value, first_report, last_report
FROM bounded
WHERE report_date = last_report
GROUP BY ALL
