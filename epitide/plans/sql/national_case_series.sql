-- uses: visit_rows
SELECT report_date, disease, reference_date, 'US' AS geo_value, sum(value)::BIGINT AS confirm
FROM visit_rows
GROUP BY report_date, disease, reference_date
