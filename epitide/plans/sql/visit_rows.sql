-- Emergency visits of the modelled diseases, under their public labels.
SELECT * REPLACE (if(disease = 'COVID-19/Omicron', 'COVID-19', disease) AS disease)
FROM facility_counts
WHERE metric = 'count_ed_visits' AND disease IN ('COVID-19/Omicron', 'Influenza', 'RSV', 'test')
