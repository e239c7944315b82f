WITH stored AS (
    SELECT *, struct_pack(parameter, geo_value, disease, reference_date) AS history
    FROM parameter_pmfs
),
valid AS (
    SELECT *, struct_pack(parameter, geo_value, disease, reference_date) AS history
    FROM pmf_updates
    WHERE len([p FOR p IN value IF p BETWEEN 0 AND 1]) = len(value)
        AND abs(list_sum(value) - 1) <= 1e-10
),
accepted AS (
    FROM valid u
    WHERE NOT EXISTS (
        FROM stored s
        WHERE s.history IS NOT DISTINCT FROM u.history
            AND (u.start_date <= s.start_date OR u.start_date < s.end_date)
    )
    QUALIFY row_number() OVER (PARTITION BY history, start_date ORDER BY update_id DESC) = 1
)
SELECT
    parameter, geo_value, disease, start_date,
    coalesce(
        s.end_date,
        (SELECT min(start_date) FROM accepted u WHERE u.history IS NOT DISTINCT FROM s.history)
    ) AS end_date,
    reference_date, value
FROM stored s
UNION ALL
SELECT
    parameter, geo_value, disease, start_date,
    lead(start_date) OVER (PARTITION BY history ORDER BY start_date), reference_date, value
FROM accepted
