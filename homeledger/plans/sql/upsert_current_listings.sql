SELECT listing_key, extract_month, mls_status, list_price, close_price,
    min(extract_month) OVER (PARTITION BY listing_key) AS first_extract_month
FROM typed_rows
WHERE dataset = 'listing' AND listing_key IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY listing_key
    ORDER BY extract_month DESC, list_price DESC NULLS LAST, close_price DESC NULLS LAST,
        mls_status DESC NULLS LAST) = 1
