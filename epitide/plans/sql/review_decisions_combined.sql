-- uses: review_pieces
SELECT
    * EXCLUDE (listed),
    if(listed SIMILAR TO '\d{8}', try_strptime(listed, '%Y%m%d')::DATE, NULL) AS reference_date,
    state_abb AS geo_value
FROM review_pieces
