SELECT listing_key, close_date, listing_contract_date, purchase_contract_date,
    contract_status_change_date, close_price, living_area, days_on_market, bedrooms_total,
    bathrooms_total_integer, latitude, longitude,
    (
        SELECT coalesce(string_agg(twin_column, ',' ORDER BY twin_column), '')
        FROM twin_counts WHERE n_different_typed > 0 AND NOT is_sparse_typed
    ) AS twins_kept,
    COLUMNS('_flag$')
FROM listings
