-- uses: valid_requests, outlier_points
SELECT
    request_id, p.state AS geo_value, p.disease, job_id, r.report_date,
    r.report_date - 56 AS min_reference_date, r.report_date - 1 AS max_reference_date,
    p.path AS exclusions_path,
    count(DISTINCT reference_date) AS n_points,
    concat_ws('_', request_id, p.state, p.disease) AS task_id
FROM valid_requests r
JOIN outlier_points p
    ON p.report_date = r.report_date AND p.path = 'outliers-v2/' || r.report_date || '.csv'
WHERE r.kind = 'rerun' AND reference_date IS NOT NULL
    AND p.state IN (SELECT geo_value FROM jurisdictions)
    AND p.disease IN ('COVID-19', 'Influenza', 'RSV')
GROUP BY ALL
