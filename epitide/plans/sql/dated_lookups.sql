-- Each task's three lookups, 'used' as of its own day and 'current' as of the newest version.
-- uses: tasks, checked_pmfs
WITH wanted AS (
    SELECT
        task_id, disease, geo_value, report_date,
        left(parameters.as_of_date, 10) AS as_of_text,
        unnest(['generation_interval', 'delay', 'right_truncation']) AS parameter,
        unnest([
            parameters.generation_interval.path,
            parameters.delay_interval.path,
            parameters.right_truncation.path
        ]) AS path
    FROM tasks
),
asked AS (
    SELECT *, 'used' AS moment,
        if(as_of_text SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(as_of_text AS DATE), NULL) AS as_of
    FROM wanted
    UNION ALL
    SELECT *, 'current', (SELECT max(start_date) FROM checked_pmfs) FROM wanted
),
chosen AS (
    SELECT a.task_id, a.moment, p.*, count(*) OVER (PARTITION BY task_id, moment, p.parameter) AS n
    FROM asked a
    JOIN checked_pmfs p
        ON p.parameter = a.parameter AND p.disease = a.disease
        AND p.geo_value IS NOT DISTINCT FROM if(a.parameter = 'right_truncation', a.geo_value, NULL)
    WHERE start_date <= as_of AND (end_date IS NULL OR as_of < end_date)
        AND (a.parameter <> 'right_truncation' OR coalesce(reference_date <= report_date, true))
    QUALIFY row_number() OVER (
        PARTITION BY task_id, moment, p.parameter
        ORDER BY
            reference_date DESC NULLS LAST,
            start_date DESC,
            [{'known': x IS NOT NULL, 'x': x} FOR x IN value] DESC NULLS LAST
    ) = 1
),
judged AS (
    SELECT
        task_id, moment, parameter, start_date, reference_date, value,
        CASE
            WHEN path IS NULL THEN 'not_specified'
            WHEN as_of IS NULL THEN 'wrapped_error'
            WHEN n IS NULL OR (n > 1 AND parameter <> 'right_truncation')
                THEN 'not_one_row_returned'
            ELSE chosen.status
        END AS status
    FROM asked LEFT JOIN chosen USING (task_id, moment, parameter)
)
SELECT
    task_id, moment, parameter, status,
    if(status = 'ok', start_date, NULL) AS start_date,
    if(status = 'ok', reference_date, NULL) AS reference_date,
    if(status = 'ok', value, NULL) AS pmf
FROM judged
