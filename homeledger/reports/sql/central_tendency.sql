SELECT dataset, count(price) AS n_prices, median(price) AS median_price, avg(price) AS mean_price
FROM homes
GROUP BY dataset
