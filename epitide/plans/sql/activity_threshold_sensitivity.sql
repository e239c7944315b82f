-- uses: period_visits, active_facilities
SELECT
    report_date, geo_value, min_days,
    count(DISTINCT facility_id) AS n_facilities,
    count(DISTINCT facility_id) FILTER (active_days >= min_days) AS kept_facilities,
    coalesce(sum(value), 0)::BIGINT AS visits,
    coalesce(sum(value) FILTER (active_days >= min_days), 0)::BIGINT AS kept_visits
FROM period_visits
JOIN (SELECT *, unnest([45, 51, 53, 56]) AS min_days FROM active_facilities)
    USING (report_date, facility_id)
WHERE geo_value <> 'US'
GROUP BY report_date, geo_value, min_days
