-- The filled-in rows of usable workbooks, once per trimmed piece of their list of dates.
-- uses: review_sheet_checks
WITH filled_in AS (
    SELECT *, string_split(coalesce(cells[10], ''), '|') AS pieces
    FROM review_sheets JOIN review_sheet_checks USING (workbook, sheet)
    WHERE workbook_status <> 'rejected' AND row_num > 3 AND cells[1] IS NOT NULL
)
SELECT
    workbook,
    if(sheet = 'Rt_Review_COVID', 'COVID-19', replace(sheet, 'Rt_Review_', '')) AS pathogen,
    row_num,
    generate_subscripts(pieces, 1)::INT AS piece,
    report_date,
    cells[1] AS state,
    cells[6] AS state_abb,
    cells[7] AS review_1_decision,
    cells[8] AS reviewer_2_decision,
    cells[9] AS final_decision,
    regexp_replace(unnest(pieces), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS listed
FROM filled_in
