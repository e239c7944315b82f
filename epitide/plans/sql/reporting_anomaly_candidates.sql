-- uses: state_case_series
WITH histories AS (
    SELECT *, list(confirm::DOUBLE) OVER earlier AS history
    FROM state_case_series
    WHERE confirm IS NOT NULL
    WINDOW earlier AS (
        PARTITION BY report_date, geo_value, disease ORDER BY reference_date
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
),
baselines AS (SELECT *, list_median(history) AS baseline FROM histories WHERE len(history) >= 7),
scores AS (
    SELECT
        * EXCLUDE (history),
        (confirm - baseline) / greatest(
            list_median([abs(h - baseline) FOR h IN history]), sqrt(greatest(baseline, 0)), 1
        ) AS score
    FROM baselines
)
SELECT *, if(score > 0, 'spike', 'dip') AS direction FROM scores WHERE abs(score) > 5
