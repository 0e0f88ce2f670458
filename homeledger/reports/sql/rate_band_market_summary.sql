SELECT floor(rate_30yr_fixed * 4) / 4 AS band_low, count(*) AS n_sales,
    count(DISTINCT year_month) AS n_months, median(close_price) AS median_close_price,
    median(days_on_market) AS median_days_on_market,
    100 * avg((close_price > list_price)::INT) AS above_list_pct
FROM sales
GROUP BY band_low
