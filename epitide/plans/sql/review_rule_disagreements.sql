-- uses: review_exclusions_by_decision, review_exclusions_by_dates
WITH decided AS (SELECT * EXCLUDE (type) FROM review_exclusions_by_decision),
dated AS (SELECT * EXCLUDE (type) FROM review_exclusions_by_dates WHERE kind <> 'legacy')
SELECT *, 'by_decision' AS only_in FROM (FROM decided EXCEPT FROM dated)
UNION ALL
SELECT *, 'by_dates' FROM (FROM dated EXCEPT FROM decided)
