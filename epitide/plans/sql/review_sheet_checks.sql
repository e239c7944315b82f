WITH wanted AS (
    SELECT workbook, unnest(['Rt_Review_COVID', 'Rt_Review_Influenza', 'Rt_Review_RSV']) AS sheet
    FROM (SELECT DISTINCT workbook FROM review_sheets)
),
checked AS (
    SELECT
        workbook,
        sheet,
        CASE
            WHEN count(row_num) = 0 THEN 'missing'
            WHEN max(row_num) <= 3 THEN 'empty'
            WHEN count(*) FILTER (row_num > 3 AND len(cells) >= 11) = 0 THEN 'too_few_columns'
            ELSE 'ok'
        END AS status,
        count(cells[1]) FILTER (row_num > 3) AS n_states
    FROM wanted LEFT JOIN review_sheets USING (workbook, sheet)
    GROUP BY workbook, sheet
)
SELECT
    *,
    CASE
        WHEN bool_or(status = 'too_few_columns') OVER (PARTITION BY workbook) THEN 'rejected'
        WHEN sum(n_states) OVER (PARTITION BY workbook) = 0 THEN 'nothing_left'
        ELSE 'ok'
    END AS workbook_status
FROM checked
