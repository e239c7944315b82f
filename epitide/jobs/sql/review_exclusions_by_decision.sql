-- uses: review_decisions_combined
SELECT
    'point' AS kind, report_date, state_abb AS state, pathogen AS disease, reference_date,
    NULL::VARCHAR AS type
FROM review_decisions_combined
WHERE contains(final_decision, 'Drop Point')
UNION ALL
SELECT
    'state', report_date, state_abb, pathogen, NULL,
    CASE final_decision
        WHEN 'Exclude State (Data)' THEN 'Data' WHEN 'Exclude State (Model)' THEN 'Model'
    END
FROM review_decisions_combined
WHERE contains(final_decision, 'Exclude State')
