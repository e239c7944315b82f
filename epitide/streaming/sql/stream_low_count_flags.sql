-- uses: state_case_series
WITH aged AS (
    SELECT
        *,
        max(reference_date) OVER (PARTITION BY report_date, geo_value, disease) - reference_date
            AS age
    FROM state_case_series
    WHERE report_date - reference_date BETWEEN 1 AND 56
)
SELECT
    report_date, geo_value, disease,
    max(reference_date) AS last_date,
    coalesce(sum(confirm) FILTER (age <= 6), 0)::BIGINT AS last_week,
    coalesce(sum(confirm) FILTER (age BETWEEN 7 AND 13), 0)::BIGINT AS previous_week,
    least(last_week, previous_week) < if(disease = 'RSV', 5, 10) AS low_case_count
FROM aged
GROUP BY report_date, geo_value, disease
