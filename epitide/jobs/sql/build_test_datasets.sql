WITH last_reported AS (
    FROM facility_counts
    WHERE metric = 'count_ed_visits' AND disease = 'Influenza'
    QUALIFY report_date = max(report_date) OVER (PARTITION BY reference_date)
),
first_days AS (
    SELECT reference_date, sum(value)::BIGINT AS value
    FROM last_reported
    GROUP BY reference_date
    ORDER BY reference_date
    LIMIT 150
)
SELECT
    unnest(['test', 'US']) AS geo_value, reference_date,
    (SELECT max(reference_date) + 1 FROM last_reported) AS report_date,
    'test' AS disease, 'count_ed_visits' AS metric, value
FROM first_days
