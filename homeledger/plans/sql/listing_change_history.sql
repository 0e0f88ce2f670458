WITH states AS (
    SELECT listing_key, extract_month, mls_status, list_price
    FROM typed_rows WHERE dataset = 'listing' AND listing_key IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY listing_key, extract_month
        ORDER BY list_price DESC NULLS LAST, mls_status DESC NULLS LAST) = 1
),
starts AS (
    FROM states
    WINDOW earlier AS (PARTITION BY listing_key ORDER BY extract_month)
    QUALIFY row_number() OVER earlier = 1
        OR mls_status IS DISTINCT FROM lag(mls_status) OVER earlier
        OR list_price IS DISTINCT FROM lag(list_price) OVER earlier
)
SELECT listing_key, (row_number() OVER versions)::INT AS version_no, mls_status, list_price,
    extract_month AS valid_from, lead(extract_month) OVER versions AS valid_to
FROM starts
WINDOW versions AS (PARTITION BY listing_key ORDER BY extract_month)
