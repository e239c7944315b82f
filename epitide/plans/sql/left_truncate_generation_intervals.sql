-- uses: checked_pmfs
SELECT
    geo_value, disease, start_date, end_date,
    value[1] AS removed_mass,
    if(list_sum(value[2:]) > 0, [0::DOUBLE] || [p / list_sum(value[2:]) FOR p IN value[2:]], NULL)
        AS pmf
FROM checked_pmfs
WHERE parameter = 'generation_interval' AND status = 'ok'
