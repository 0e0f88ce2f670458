SELECT dataset, measure, q1, q3, q3 - q1 AS iqr, lower_bound, upper_bound,
    count(*) FILTER (v < lower_bound OR v > upper_bound) AS n_outliers,
    round_even(10000 * n_outliers / any_value(n_homes), 0) / 100 AS outlier_pct
FROM measure_stats
LEFT JOIN measure_values USING (dataset, measure)
LEFT JOIN (SELECT dataset, count(*) AS n_homes FROM homes GROUP BY dataset) USING (dataset)
GROUP BY dataset, measure, q1, q3, lower_bound, upper_bound
