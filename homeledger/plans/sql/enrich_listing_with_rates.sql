SELECT listing_key, extract_month, listing_contract_date, year_month, list_price, rate_30yr_fixed
FROM listings
