-- uses: visit_rows
SELECT report_date, geo_value, disease, reference_date, sum(value)::BIGINT AS confirm
FROM visit_rows
WHERE geo_value <> 'US'
GROUP BY ALL
