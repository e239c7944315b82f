SELECT
    report_date, metric, disease,
    count(*) AS n_rows,
    count(*) - count(value) AS n_null,
    count(DISTINCT facility_id) AS n_facilities,
    sum(value)::BIGINT AS total,
    min(reference_date) AS first_day,
    max(reference_date) AS last_day
FROM facility_counts
GROUP BY ALL
