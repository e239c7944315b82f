-- uses: all_series
WITH marked AS (
    SELECT
        *,
        EXISTS (
            FROM point_exclusions p
            WHERE p.report_date = s.report_date AND p.reference_date = s.reference_date
                AND p.disease = s.disease AND p.state = s.geo_value
        ) AS excluded
    FROM all_series s
)
SELECT * REPLACE (if(excluded, NULL, confirm) AS confirm) FROM marked
