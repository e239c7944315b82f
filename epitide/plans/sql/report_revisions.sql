-- uses: state_case_series
SELECT
    s.report_date, s.geo_value, s.disease, s.reference_date,
    p.report_date AS previous_report, p.confirm AS previous_confirm, s.confirm,
    s.confirm - p.confirm AS revision,
    (s.report_date - s.reference_date - 1)::INT AS lag_days
FROM state_case_series s
ASOF JOIN state_case_series p
    ON s.geo_value = p.geo_value AND s.disease = p.disease
    AND s.reference_date = p.reference_date AND s.report_date > p.report_date
WHERE s.confirm IS DISTINCT FROM p.confirm
