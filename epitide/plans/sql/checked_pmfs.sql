-- Every stored version with its status as a probability mass function.
SELECT
    *,
    CASE
        WHEN coalesce(len(value), 0) = 0 THEN 'not_a_pmf'
        WHEN len([p FOR p IN value IF p BETWEEN 0 AND 1]) < len(value) THEN 'invalid_pmf'
        WHEN abs(list_sum(value) - 1) > 1e-10 THEN 'invalid_pmf'
        ELSE 'ok'
    END AS status
FROM parameter_pmfs
