SELECT county_or_parish, year_month,
    count(*) FILTER (dataset = 'listing') AS n_listings,
    count(*) FILTER (dataset = 'sold') AS n_sales,
    sum(close_price) FILTER (dataset = 'sold') AS sales_volume,
    median(close_price) FILTER (dataset = 'sold') AS median_close_price,
    median(days_on_market) FILTER (dataset = 'sold') AS median_days_on_market,
    100 * avg((close_price > list_price)::INT) FILTER (dataset = 'sold') AS above_list_pct,
    rate_30yr_fixed
FROM homes
WHERE county_or_parish IS NOT NULL AND year_month IS NOT NULL
GROUP BY ALL
