-- uses: truncation_nowcast
WITH smooth AS (
    SELECT
        *,
        list_avg(list(nowcast) OVER (PARTITION BY task_id ORDER BY reference_date ROWS 6 PRECEDING))
            AS smoothed
    FROM truncation_nowcast
),
logged AS (SELECT *, ln(if(smoothed > 0, smoothed, NULL)) AS level FROM smooth),
differenced AS (
    SELECT *, level - lag(level) OVER (PARTITION BY task_id ORDER BY reference_date) AS growth
    FROM logged
)
SELECT
    task_id, reference_date, smoothed, smoothed * reported_share AS expected_obs,
    if(abs(growth) < 1e-9, 0, growth) AS growth_rate
FROM differenced
