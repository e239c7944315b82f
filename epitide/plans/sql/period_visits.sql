-- The visit rows of the eight weeks before their report.
-- uses: visit_rows
SELECT * FROM visit_rows WHERE report_date - reference_date BETWEEN 1 AND 56
