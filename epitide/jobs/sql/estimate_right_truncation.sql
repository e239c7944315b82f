-- uses: state_case_series
WITH known AS (
    SELECT *, report_date - reference_date - 1 AS lag_days
    FROM state_case_series
    WHERE confirm IS NOT NULL
),
matured AS (
    SELECT geo_value, disease, reference_date, arg_min(confirm, report_date) AS mature
    FROM known
    WHERE lag_days >= 21
    GROUP BY ALL
),
pairs AS (
    FROM known JOIN matured USING (geo_value, disease, reference_date)
    WHERE lag_days BETWEEN 0 AND 20
),
ratios AS (
    SELECT
        geo_value, disease, lags.lag_days, count(mature) AS n_pairs,
        if(sum(mature) > 0, sum(confirm) / sum(mature), NULL) AS raw_share
    FROM (SELECT DISTINCT geo_value, disease, unnest(range(21))::INT AS lag_days FROM pairs) lags
    LEFT JOIN pairs USING (geo_value, disease, lag_days)
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        if(lag_days = 20, 1, least(greatest(max(raw_share) OVER rising, 0), 1)) AS reported_share
    FROM ratios
    WINDOW rising AS (PARTITION BY geo_value, disease ORDER BY lag_days)
)
SELECT *, reported_share - lag(reported_share, 1, 0) OVER by_lag AS probability
FROM shares
WINDOW by_lag AS (PARTITION BY geo_value, disease ORDER BY lag_days)
