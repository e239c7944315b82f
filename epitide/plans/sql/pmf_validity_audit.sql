-- uses: checked_pmfs
SELECT
    parameter, geo_value, disease, start_date, end_date, reference_date,
    coalesce(len(value), 0)::INT AS n_elements,
    status,
    if(status = 'ok', list_sum([value[k + 1] * k FOR k IN range(len(value))]), NULL) AS mean_days
FROM checked_pmfs
