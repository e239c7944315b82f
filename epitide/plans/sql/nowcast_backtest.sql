-- uses: tasks, truncation_nowcast, all_series
WITH errors AS (
    SELECT
        t.disease, lag_days, abs(n.confirm - s.confirm) AS raw, abs(nowcast - s.confirm) AS corrected
    FROM truncation_nowcast n
    JOIN tasks t USING (task_id)
    JOIN all_series s
        ON s.geo_value = t.geo_value AND s.disease = t.disease
        AND s.reference_date = n.reference_date AND s.report_date = t.report_date + 28
    WHERE nowcast IS NOT NULL AND s.confirm IS NOT NULL
)
SELECT
    disease, lag_days, count(*) AS n_points, avg(raw) AS raw_error,
    avg(if(corrected < 1e-6, 0, corrected)) AS nowcast_error
FROM errors
GROUP BY ALL
