-- The lines of the usable stored outlier files.
-- uses: read_exclusion_files
SELECT path, reference_date, report_date, geo_value AS state, disease
FROM read_exclusion_files
WHERE status = 'ok'
