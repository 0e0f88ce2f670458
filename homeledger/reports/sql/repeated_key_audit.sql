SELECT dataset, listing_key, sum(n)::BIGINT AS n_rows,
    len(list_distinct(flatten(list(extracts)))) AS n_extracts, count(*) AS n_variants,
    min(list_min(extracts)) AS first_extract, max(list_max(extracts)) AS last_extract
FROM (
    SELECT if(typeof(COLUMNS(* EXCLUDE (extract_month))) = 'DOUBLE'
                  AND isnan(try_cast(COLUMNS(* EXCLUDE (extract_month)) AS DOUBLE)),
              NULL, COLUMNS(* EXCLUDE (extract_month))),
        count(*) AS n, list(extract_month) AS extracts
    FROM stored_rows WHERE listing_key IS NOT NULL GROUP BY ALL
)
GROUP BY dataset, listing_key
HAVING sum(n) > 1
