WITH numbered AS MATERIALIZED (SELECT row_number() OVER () AS row_no, * FROM listing),
filled AS (
    SELECT row_no, count(*) FILTER (column_type != 'DOUBLE' OR text NOT LIKE '%nan')::INT AS n_present
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM numbered)
    UNPIVOT (text FOR column_name IN (COLUMNS(* EXCLUDE (row_no))))
    JOIN (FROM stored_columns WHERE dataset = 'listing') USING (column_name)
    GROUP BY row_no)
SELECT listing_key, extract_month, mls_status, if(isnan(list_price), NULL, list_price) AS list_price,
    unparsed_address, n_present
FROM numbered JOIN filled USING (row_no)
