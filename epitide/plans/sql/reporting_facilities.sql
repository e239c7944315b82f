-- The exact figures that approx_reporting_facilities estimates.
-- uses: visit_rows
SELECT
    report_date, geo_value, reference_date,
    count(*) AS n_rows, count(DISTINCT facility_id) AS n_facilities
FROM (
    SELECT * FROM visit_rows WHERE geo_value <> 'US'
    UNION ALL
    SELECT * REPLACE ('US' AS geo_value) FROM visit_rows
)
WHERE value IS NOT NULL
GROUP BY ALL
