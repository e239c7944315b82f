-- uses: visit_rows
WITH compared AS (
    SELECT report_date AS d FROM facility_counts
    INTERSECT
    SELECT report_date + 7 FROM facility_counts
),
totals AS (
    SELECT
        d, geo_value, disease, facility_id,
        coalesce(sum(value) FILTER (report_date = d - 7), 0)::BIGINT AS previous_total,
        coalesce(sum(value) FILTER (report_date = d), 0)::BIGINT AS current_total,
        current_total - previous_total AS revision
    FROM compared JOIN visit_rows ON report_date IN (d, d - 7)
    WHERE geo_value <> 'US' AND reference_date BETWEEN d - 56 AND d - 8
    GROUP BY d, geo_value, disease, facility_id
)
SELECT
    d AS report_date, geo_value, disease,
    (row_number() OVER (PARTITION BY d, geo_value, disease
                        ORDER BY abs(revision) DESC, facility_id))::INT AS position,
    facility_id, previous_total, current_total, revision
FROM totals
WHERE revision <> 0
QUALIFY position <= 3
