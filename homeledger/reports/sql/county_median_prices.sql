SELECT dataset, county_or_parish, count(*) AS n_rows, count(price) AS n_prices,
    median(price) AS median_price
FROM homes
WHERE county_or_parish IS NOT NULL
GROUP BY ALL
