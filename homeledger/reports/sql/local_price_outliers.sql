SELECT listing_key, county_or_parish, property_sub_type, close_price,
    q[1] - 1.5 * (q[2] - q[1]) AS lower_bound, q[2] + 1.5 * (q[2] - q[1]) AS upper_bound,
    close_price NOT BETWEEN g[1] - 1.5 * (g[2] - g[1]) AND g[2] + 1.5 * (g[2] - g[1])
        AS global_outlier
FROM sales
JOIN (
    SELECT county_or_parish, property_sub_type, quantile_cont(close_price, [0.25, 0.75]) AS q
    FROM sales GROUP BY ALL
) USING (county_or_parish, property_sub_type),
(SELECT quantile_cont(close_price, [0.25, 0.75]) AS g FROM sales)
WHERE close_price NOT BETWEEN lower_bound AND upper_bound
