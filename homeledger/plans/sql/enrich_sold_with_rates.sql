SELECT listing_key, extract_month, close_date, year_month, close_price, rate_30yr_fixed FROM sales
