WITH versions AS (
    SELECT
        struct_pack(parameter, geo_value, disease, reference_date) AS history, start_date, end_date
    FROM parameter_pmfs
    WHERE end_date IS NULL OR end_date > start_date
),
turning_points AS (
    SELECT history, start_date AS day FROM versions
    UNION
    SELECT history, end_date FROM versions WHERE end_date IS NOT NULL
),
states AS (
    SELECT
        t.history,
        day,
        count(*) FILTER (start_date <= day AND (end_date IS NULL OR day < end_date)) AS in_force,
        CASE
            WHEN in_force > 1 THEN 'overlap'
            WHEN in_force = 0 AND max(start_date) > day THEN 'gap'
            ELSE 'fine'
        END AS issue
    FROM turning_points t JOIN versions v ON v.history IS NOT DISTINCT FROM t.history
    GROUP BY t.history, day
),
changes AS (
    FROM states QUALIFY issue IS DISTINCT FROM lag(issue) OVER (PARTITION BY history ORDER BY day)
),
periods AS (SELECT *, lead(day) OVER (PARTITION BY history ORDER BY day) AS to_date FROM changes)
SELECT history.*, day AS from_date, to_date, issue FROM periods WHERE issue <> 'fine'
