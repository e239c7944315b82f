-- uses: state_case_series, national_case_series
SELECT * FROM state_case_series
UNION ALL BY NAME
SELECT * FROM national_case_series
