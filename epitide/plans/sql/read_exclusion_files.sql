WITH files AS (SELECT path, content FROM stored_files WHERE ends_with(path, '.csv')),
split AS (
    SELECT path, regexp_extract_all(content, '("[^"]*"|[^"\r\n])+') AS lines FROM files
),
records AS (
    SELECT
        path,
        n,
        [
            nullif(if(starts_with(field, '"'), replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1)
        ] AS fields
    FROM (SELECT path, generate_subscripts(lines, 1) AS n, unnest(lines) AS line FROM split)
),
named AS (
    SELECT
        path,
        r.n,
        len(r.fields) = len(h.fields)
            AND list_has_all(h.fields, ['reference_date', 'report_date', 'state', 'disease'])
            AS fits,
        r.fields[list_position(h.fields, 'reference_date')] AS reference_text,
        r.fields[list_position(h.fields, 'report_date')] AS report_text,
        try_cast(reference_text AS DATE) AS reference_date,
        try_cast(report_text AS DATE) AS report_date,
        r.fields[list_position(h.fields, 'state')] AS geo_value,
        r.fields[list_position(h.fields, 'disease')] AS disease
    FROM records r JOIN (FROM records WHERE n = 1) h USING (path)
),
verdicts AS (
    SELECT
        path,
        CASE
            WHEN count(n) = 0 OR NOT bool_and(fits) OR bool_or(n > 1 AND (
                reference_date::VARCHAR IS DISTINCT FROM reference_text
                OR report_date::VARCHAR IS DISTINCT FROM report_text
            )) THEN 'wrapped_invalid_query'
            WHEN count(n) = 1 THEN 'empty_return'
            ELSE 'ok'
        END AS status
    FROM files LEFT JOIN named USING (path)
    GROUP BY path
)
SELECT v.path, status, reference_date, report_date, geo_value, disease
FROM verdicts v LEFT JOIN named ON named.path = v.path AND status = 'ok' AND n > 1
