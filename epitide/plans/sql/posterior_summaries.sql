-- uses: posterior_intervals, observation_rows
SELECT * FROM posterior_intervals
UNION ALL BY NAME
SELECT * FROM observation_rows
