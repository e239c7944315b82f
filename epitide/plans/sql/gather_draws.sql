-- uses: draw_values
SELECT v.*, d.date AS reference_date
FROM draw_values v
LEFT JOIN (SELECT DISTINCT * FROM fit_dates WHERE date IS NOT NULL) d
    ON d.task_id = v.task_id AND d.time = v.time
    AND d.parameter = CASE _variable
        WHEN 'Rt' THEN 'R' WHEN 'growth_rate' THEN 'r' ELSE 'imputed_reports'
    END
