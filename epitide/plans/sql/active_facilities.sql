-- uses: period_visits
SELECT
    report_date,
    facility_id,
    count(DISTINCT reference_date) FILTER (value IS NOT NULL) AS active_days,
    active_days / 56 AS active_share,
    active_share >= 0.94 AS active
FROM period_visits
GROUP BY report_date, facility_id
