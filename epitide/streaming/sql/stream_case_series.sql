-- uses: visit_rows
SELECT
    report_date, geo_value, disease, reference_date, sum(value)::BIGINT AS confirm,
    count(*) AS n_rows
FROM (
    SELECT * FROM visit_rows WHERE geo_value <> 'US'
    UNION ALL
    SELECT * REPLACE ('US' AS geo_value) FROM visit_rows
)
GROUP BY ALL
