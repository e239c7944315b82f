-- uses: visit_rows
WITH listed AS (
    SELECT DISTINCT report_date, disease, reference_date, state AS geo_value, true AS is_listed
    FROM point_exclusions
),
parts AS (
    SELECT
        report_date, disease, reference_date,
        coalesce(sum(value), 0)::BIGINT AS national,
        coalesce(sum(value) FILTER (geo_value <> 'US' AND is_listed IS NULL), 0)::BIGINT
            AS kept_visits,
        coalesce(sum(value) FILTER (geo_value <> 'US' AND is_listed), 0)::BIGINT AS excluded_visits,
        coalesce(sum(value) FILTER (geo_value IS NULL OR geo_value = 'US'), 0)::BIGINT
            AS unplaced_visits,
        count(DISTINCT geo_value) FILTER (geo_value <> 'US' AND is_listed) AS n_excluded_places
    FROM visit_rows LEFT JOIN listed USING (report_date, disease, reference_date, geo_value)
    GROUP BY report_date, disease, reference_date
)
SELECT parts.*, is_listed IS NOT NULL AS national_excluded
FROM parts
LEFT JOIN (FROM listed WHERE geo_value = 'US') USING (report_date, disease, reference_date)
