SELECT listing_key, extract_month, close_price, len(raised)::INT AS n_flags,
    array_to_string(raised, ',') AS reasons
FROM sales
WHERE len(raised) > 0
