-- uses: state_case_series
SELECT
    geo_value, disease, reference_date,
    max(s.report_date) AS report_date, arg_max_null(s.confirm, s.report_date) AS confirm,
    min(s.report_date) AS first_report, arg_min_null(s.confirm, s.report_date) AS first_confirm
FROM state_case_series s
GROUP BY ALL
