-- uses: period_visits, active_facilities
WITH silent AS (
    SELECT report_date, facility_id, report_date - unnest(range(1, 57))::INT AS day
    FROM active_facilities
    EXCEPT
    SELECT report_date, facility_id, reference_date FROM period_visits WHERE value IS NOT NULL
),
runs AS (
    SELECT *, day - (row_number() OVER (PARTITION BY report_date, facility_id ORDER BY day))::INT
        AS run
    FROM silent
)
SELECT
    report_date, facility_id, min(day) AS gap_start, max(day) AS gap_end,
    count(*)::INT AS gap_days, max(day) = report_date - 1 AS ongoing
FROM runs
GROUP BY report_date, facility_id, run
