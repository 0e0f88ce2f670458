SELECT listing_key, close_date, listing_contract_date, purchase_contract_date,
    contract_status_change_date, close_price, living_area, days_on_market, bedrooms_total,
    bathrooms_total_integer, latitude, longitude, COLUMNS('_flag$')
FROM sales
