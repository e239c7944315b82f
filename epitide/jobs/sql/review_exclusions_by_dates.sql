-- uses: review_pieces
WITH dated AS (
    SELECT *, try_strptime(listed, ['%Y%m%d', '%Y-%m-%d', '%Y/%m/%d'])::DATE AS reference_date
    FROM review_pieces
    WHERE listed SIMILAR TO '\d{8}|\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d' AND reference_date IS NOT NULL
)
SELECT
    'point' AS kind, report_date, state_abb AS state, pathogen AS disease, reference_date,
    NULL::VARCHAR AS type
FROM dated
UNION ALL
SELECT
    'legacy', report_date, lower(state_abb),
    CASE pathogen WHEN 'COVID-19' THEN 'covid' WHEN 'Influenza' THEN 'flu' ELSE 'rsv' END,
    reference_date, NULL
FROM dated
UNION ALL
SELECT
    'state', report_date, state_abb, pathogen, NULL,
    nullif(regexp_extract(final_decision, 'Data|Model'), '')
FROM review_pieces
WHERE final_decision IN ('Exclude State', 'Exclude State (Data)', 'Exclude State (Model)')
