-- uses: dated_lookups
SELECT
    task_id, parameter, u.start_date AS used_start_date, c.start_date AS current_start_date,
    list_sum([
        abs(coalesce(u.pmf[k], 0) - coalesce(c.pmf[k], 0))
        FOR k IN generate_series(1, greatest(len(u.pmf), len(c.pmf)))
    ]) / 2 AS distance
FROM dated_lookups u JOIN dated_lookups c USING (task_id, parameter)
WHERE u.moment = 'used' AND c.moment = 'current' AND u.status = 'ok' AND c.status = 'ok'
    AND distance > 1e-9
