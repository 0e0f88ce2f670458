SELECT (SELECT count(*) FROM listing) AS n_rows, count(*) AS n_residential,
    100 * count(*) / (SELECT nullif(count(*), 0) FROM listing) AS residential_pct,
    100 - 100 * count(*) / (SELECT nullif(count(*), 0) FROM listing) AS other_pct,
    (
        SELECT count(*)::INT FROM home_columns
        WHERE dataset = 'listing' AND (is_core OR NOT is_sparse)
    ) AS n_columns_kept,
    median(price) AS median_price, avg(price) AS mean_price,
    median(days_on_market) AS median_days_on_market,
    100 * avg((price > earlier_price)::INT) AS above_pct,
    100 * avg((price < earlier_price)::INT) AS below_pct,
    100 * avg((price = earlier_price)::INT) AS at_pct,
    count(*) FILTER (close_date < listing_contract_date) AS close_before_listing,
    count(*) FILTER (close_date < purchase_contract_date) AS close_before_purchase,
    count(*) FILTER (purchase_contract_date < listing_contract_date) AS purchase_before_listing,
    (
        SELECT county_or_parish FROM listings
        WHERE county_or_parish IS NOT NULL AND price IS NOT NULL
        GROUP BY 1 ORDER BY median(price) DESC, 1 LIMIT 1
    ) AS top_county
FROM listings
