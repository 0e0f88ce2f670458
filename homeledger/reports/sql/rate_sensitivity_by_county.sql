SELECT county_or_parish, lag_months::INT AS lag_months, count(rate) AS n_months,
    if(n_months >= 3 AND min(rate) < max(rate) AND count(DISTINCT n) FILTER (rate IS NOT NULL) > 1,
       corr(rate, n), NULL) AS sales_correlation,
    if(n_months >= 3 AND min(rate) < max(rate) AND count(DISTINCT p) FILTER (rate IS NOT NULL) > 1,
       corr(rate, p), NULL) AS price_correlation
FROM (
    SELECT county_or_parish, date_trunc('month', close_date) AS first_day, count(*) AS n,
        median(close_price) AS p, unnest(range(4)) AS lag_months
    FROM sales
    WHERE county_or_parish IS NOT NULL AND close_date IS NOT NULL AND close_price IS NOT NULL
    GROUP BY county_or_parish, first_day
)
LEFT JOIN (SELECT year_month, rate_30yr_fixed AS rate FROM monthly_rates)
    ON year_month = strftime(first_day - to_months(lag_months::INT), '%Y-%m')
GROUP BY county_or_parish, lag_months
