-- uses: period_visits, active_facilities
WITH kept AS (
    SELECT v.* FROM period_visits v JOIN active_facilities USING (report_date, facility_id)
    WHERE active
)
SELECT
    report_date, geo_value, disease, reference_date,
    sum(value)::BIGINT AS confirm,
    count(DISTINCT facility_id) FILTER (value IS NOT NULL) AS n_facilities
FROM (
    SELECT * FROM kept WHERE geo_value <> 'US'
    UNION ALL
    SELECT * REPLACE ('US' AS geo_value) FROM kept
)
GROUP BY ALL
