-- The lines of the outlier files that the review's sheets give.
-- uses: review_exclusions_by_dates
SELECT 'outliers-v2/' || report_date || '.csv' AS path, reference_date, report_date, state, disease
FROM review_exclusions_by_dates
WHERE kind = 'point'
